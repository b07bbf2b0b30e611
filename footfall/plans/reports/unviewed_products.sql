WITH dated AS (SELECT * FROM stored_facts JOIN dim_date_load USING (date_id))
SELECT product_id, product_name, max(full_date) AS last_viewed,
       coalesce(sum(total_view), 0)::BIGINT AS earlier_views
FROM dim_product_load
LEFT JOIN dated USING (product_id)
WHERE product_id NOT IN (SELECT product_id FROM dated WHERE full_date > (SELECT max(full_date) - 28 FROM dated))
GROUP BY product_id, product_name

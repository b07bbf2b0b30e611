SELECT day, (row_number() OVER (PARTITION BY day ORDER BY views DESC, product_id))::INTEGER AS place,
       product_id, product_name, views
FROM (
    SELECT full_date AS day, product_id, sum(total_view)::BIGINT AS views
    FROM stored_facts JOIN dim_date_load USING (date_id) GROUP BY ALL
)
LEFT JOIN dim_product_load USING (product_id)
QUALIFY place <= 10

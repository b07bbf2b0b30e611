SELECT coalesce(min(id) FILTER (batch_id IS NULL), min(id)) AS id, product_id, territory_id, date_id,
       os_id, browser_id, current_url, referrer_url, store_id, sum(total_view)::BIGINT AS total_view
FROM pooled_facts
GROUP BY ALL

SELECT id,
       count(DISTINCT (product_id, territory_id, date_id, os_id, browser_id, current_url,
                       referrer_url, store_id)) AS grains,
       count(DISTINCT store_id) AS stores, sum(total_view)::BIGINT AS total_view,
       bool_or(batch_id IS NULL) AS is_stored
FROM pooled_facts
GROUP BY id
HAVING grains > 1

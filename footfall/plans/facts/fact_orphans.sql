WITH checks AS (
    SELECT 'product' AS dimension, product_id AS written, total_view,
           coalesce(product_no IN (SELECT product_id FROM dim_product_load), false) AS known
    FROM checked_batch_rows
    UNION ALL
    SELECT 'territory', territory_id::VARCHAR, total_view,
           territory_id IN (SELECT territory_id FROM dim_territory_load)
    FROM checked_batch_rows
    UNION ALL
    SELECT 'date', date_id::VARCHAR, total_view, date_id IN (SELECT date_id FROM dim_date_load)
    FROM checked_batch_rows
    UNION ALL
    SELECT 'browser', browser_id::VARCHAR, total_view, browser_id IN (SELECT browser_id FROM stored_browsers)
    FROM checked_batch_rows
    UNION ALL
    SELECT 'os', os_id::VARCHAR, total_view, os_id IN (SELECT os_id FROM stored_systems)
    FROM checked_batch_rows
)
SELECT dimension, count(*) FILTER (known) AS matched_rows, count(*) FILTER (NOT known) AS orphan_rows,
       coalesce(sum(total_view) FILTER (NOT known), 0)::BIGINT AS orphan_views,
       count(DISTINCT written) FILTER (NOT known) AS missing_keys
FROM (SELECT unnest(['product', 'territory', 'date', 'browser', 'os']) AS dimension)
LEFT JOIN checks USING (dimension)
GROUP BY dimension

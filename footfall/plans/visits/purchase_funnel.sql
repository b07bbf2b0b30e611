WITH routes AS (
    SELECT min(store_id) FILTER (opens) AS store_id,
           string_agg(CASE collection WHEN 'view_product_detail' THEN 'v' WHEN 'add_to_cart' THEN 'a'
                           WHEN 'checkout' THEN 'c' WHEN 'purchase' THEN 'p' ELSE '' END,
                      '' ORDER BY event_no) AS steps
    FROM session_events GROUP BY device_id, session_no
)
SELECT store_id, count(*) AS sessions, count(*) FILTER (steps LIKE '%v%') AS viewed,
       count(*) FILTER (steps LIKE '%v%a%') AS carted, count(*) FILTER (steps LIKE '%v%a%c%') AS checked_out,
       count(*) FILTER (steps LIKE '%v%a%c%p%') AS purchased, purchased / nullif(viewed, 0) AS conversion
FROM routes
GROUP BY store_id

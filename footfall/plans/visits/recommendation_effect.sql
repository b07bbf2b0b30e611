WITH outcomes AS (
    SELECT min(store_id) FILTER (opens) AS store_id, min(show_recommendation) FILTER (opens) AS shown,
           (count(*) FILTER (recommendation) > 0)::INTEGER AS clicked,
           (count(*) FILTER (collection = 'add_to_cart') > 0)::INTEGER AS carted
    FROM session_events GROUP BY device_id, session_no
)
SELECT store_id, count(*) FILTER (shown = 'true') AS shown_sessions,
       count(*) FILTER (shown = 'false') AS hidden_sessions,
       avg(clicked) FILTER (shown = 'true') AS click_rate,
       avg(carted) FILTER (shown = 'true') AS shown_cart_rate,
       avg(carted) FILTER (shown = 'false') AS hidden_cart_rate,
       shown_cart_rate / nullif(hidden_cart_rate, 0) AS cart_ratio
FROM outcomes
WHERE shown IN ('true', 'false')
GROUP BY store_id

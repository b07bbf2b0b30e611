SELECT device_id, count(*) AS events, max(in_minute) AS peak_per_minute,
       count(*) FILTER (regexp_matches(user_agent, '[bB][oO][tT]/')) > 0 AS declared,
       count(DISTINCT product_id) AS products
FROM (SELECT *, count(*) OVER (PARTITION BY device_id, time_stamp // 60) AS in_minute FROM session_events)
GROUP BY device_id
HAVING declared OR peak_per_minute >= 20

WITH paused AS (
    SELECT *, time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp) > 1800 AS opens
    FROM timely_events
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY device_id ORDER BY time_stamp) AS session_no FROM paused
)
SELECT device_id, min(time_stamp) AS start_ts, max(time_stamp) AS end_ts, count(*) AS events,
       count(*) FILTER (collection = 'view_product_detail') AS product_views
FROM numbered
GROUP BY device_id, session_no

SELECT device_id, session_no, min(time_stamp) AS start_ts, max(time_stamp) AS end_ts, count(*) AS events,
       count(*) FILTER (collection = 'view_product_detail') AS product_views,
       count(*) FILTER (collection = 'purchase') > 0 AS purchased,
       min(store_id) FILTER (opens) AS store_id, min(current_url) FILTER (opens) AS landing_url,
       min(current_url) FILTER (closes) AS exit_url
FROM session_events
GROUP BY device_id, session_no

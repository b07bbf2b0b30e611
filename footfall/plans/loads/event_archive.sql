SELECT local_time::DATE AS event_date, count(*) AS events, count(DISTINCT product_id) AS products,
       min(local_time) AS first_local_time, max(local_time) AS last_local_time
FROM enrich_events
GROUP BY ALL

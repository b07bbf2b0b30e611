SELECT browser_name, os_name, count(*) AS total_view, max(local_time) AS last_local_time
FROM enrich_events
GROUP BY ALL

WITH changes AS (
    SELECT device_id, session_no, event_no, coalesce(collection, 'unknown') AS step
    FROM session_events
    QUALIFY step IS DISTINCT FROM lag(step) OVER (PARTITION BY device_id, session_no ORDER BY event_no)
), routes AS (
    SELECT string_agg(step, '>' ORDER BY event_no) AS path FROM changes GROUP BY device_id, session_no
)
SELECT path, (row_number() OVER (ORDER BY count(*) DESC, path))::INTEGER AS place, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM routes
GROUP BY path
QUALIFY place <= 100

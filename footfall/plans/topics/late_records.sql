WITH behind AS (
    SELECT topic, partition_no,
           max(time_stamp) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) - time_stamp AS lateness
    FROM decode_events
    WHERE time_stamp BETWEEN 946684800 AND 4102444799
)
SELECT topic, partition_no, allowed_seconds, count(*) AS records,
       count(*) FILTER (lateness > allowed_seconds) AS late, max(lateness) AS max_lateness
FROM (SELECT *, unnest([60, 600, 3600, 86400]) AS allowed_seconds FROM behind)
GROUP BY ALL

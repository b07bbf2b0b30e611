WITH hours AS (
    SELECT topic, partition_no, date_trunc('hour', make_timestamp(epoch_us(appended_at))) AS hour_start,
           count(*) AS records, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
    FROM topic_records GROUP BY ALL
)
SELECT *,
       coalesce(
           date_diff('hour', hour_start,
                     lead(hour_start) OVER (PARTITION BY topic, partition_no ORDER BY hour_start)) - 1,
           date_diff('hour', hour_start, max(hour_start) OVER (PARTITION BY topic))
       ) AS silent_hours,
       silent_hours >= 2 AS stalled
FROM hours

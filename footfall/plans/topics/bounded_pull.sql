WITH bounds AS (
    SELECT topic, partition_no,
           min(record_offset) FILTER (appended_at >= TIMESTAMPTZ '2020-12-01 00:00:00+00') AS first_offset,
           min(record_offset) FILTER (appended_at >= TIMESTAMPTZ '2020-12-08 00:00:00+00') AS end_offset
    FROM topic_records GROUP BY ALL
)
SELECT topic, partition_no, record_offset, make_timestamp(epoch_us(appended_at)) AS appended_at, payload
FROM topic_records JOIN bounds USING (topic, partition_no)
WHERE record_offset >= first_offset AND (end_offset IS NULL OR record_offset < end_offset)
  AND payload IS NOT NULL

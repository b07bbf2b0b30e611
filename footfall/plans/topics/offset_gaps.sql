SELECT topic, partition_no,
       lag(record_offset) OVER (PARTITION BY topic, partition_no ORDER BY record_offset) + 1 AS first_missing,
       record_offset - 1 AS last_missing, record_offset - first_missing AS missing_records,
       make_timestamp(epoch_us(appended_at)) AS resumed_at
FROM topic_records
QUALIFY missing_records > 0

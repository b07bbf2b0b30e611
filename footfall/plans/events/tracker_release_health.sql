SELECT api_version, count(*) AS records, count(*) FILTER (is_valid = 'invalid') AS invalid,
       count(*) FILTER (list_contains(reasons, 'product_id')) AS bad_product,
       count(*) FILTER (list_contains(reasons, 'local_time')) AS bad_time,
       count(*) FILTER (list_contains(reasons, 'ip')) AS bad_ip,
       make_timestamp(min(epoch_us(appended_at))) AS first_seen,
       make_timestamp(max(epoch_us(appended_at))) AS last_seen
FROM topic_records
JOIN decode_events USING (topic, partition_no, record_offset)
JOIN validate_events USING (topic, partition_no, record_offset)
WHERE NOT malformed
GROUP BY api_version

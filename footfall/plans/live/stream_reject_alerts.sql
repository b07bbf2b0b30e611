SELECT date_trunc('hour', make_timestamp(epoch_us(appended_at))) AS hour_start, count(*) AS records,
       count(*) FILTER (is_valid = 'invalid') AS invalid,
       count(*) FILTER (list_contains(reasons, 'product_id')) AS bad_product,
       count(*) FILTER (list_contains(reasons, 'local_time')) AS bad_time,
       count(*) FILTER (list_contains(reasons, 'ip')) AS bad_ip,
       records >= 10 AND 2 * invalid > records AS alert
FROM validate_events
JOIN topic_records USING (topic, partition_no, record_offset)
GROUP BY 1

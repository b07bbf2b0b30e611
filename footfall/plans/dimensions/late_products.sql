SELECT known.product_id, make_timestamp(since) AS known_since, count(*) AS early_events,
       max(since // 1000000 - epoch_us(appended_at) // 1000000) AS longest_wait_seconds
FROM screened_events
JOIN topic_records USING (topic, partition_no, record_offset)
JOIN (
    SELECT product_id, min(epoch_us(arrived_at)) AS since
    FROM usable_entries JOIN product_arrivals USING (file_no) GROUP BY 1
) known ON known.product_id = product_no
WHERE len(invalid_reasons) = 0 AND epoch_us(appended_at) < since
GROUP BY ALL

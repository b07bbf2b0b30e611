SELECT topic, partition_no, record_offset, time_stamp, ip, user_agent, store_id, local_time,
       current_url, referrer_url, product_id, invalid_reasons AS reasons, payload
FROM screened_events
JOIN topic_records USING (topic, partition_no, record_offset)
WHERE len(invalid_reasons) > 0

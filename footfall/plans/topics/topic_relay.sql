SELECT topic, partition_no, record_offset, 'airflow' AS target_topic, NULL::BLOB AS record_key, payload
FROM topic_records
LEFT JOIN (SELECT * FROM latest_positions WHERE group_name = 'relay') USING (topic, partition_no)
WHERE payload IS NOT NULL AND (next_offset IS NULL OR record_offset >= next_offset)

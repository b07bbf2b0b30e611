-- The decoded events that have a device and lie within an hour of their record's time.
SELECT decode_events.*
FROM decode_events
JOIN topic_records USING (topic, partition_no, record_offset)
WHERE device_id <> '' AND abs(time_stamp - floor(epoch_ms(appended_at) / 1000)) <= 3600

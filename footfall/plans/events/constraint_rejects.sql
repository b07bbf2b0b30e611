SELECT topic, partition_no, record_offset, refused_reasons AS reasons
FROM screened_events
WHERE NOT is_document AND len(invalid_reasons) = 0 AND len(refused_reasons) > 0

SELECT topic, partition_no, record_offset,
       CASE WHEN len(invalid_reasons) = 0 THEN 'valid' ELSE 'invalid' END AS is_valid,
       invalid_reasons AS reasons
FROM screened_events
WHERE NOT is_document

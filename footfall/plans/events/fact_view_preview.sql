SELECT * EXCLUDE (is_document, topic, partition_no, record_offset), count(*) AS total_view
FROM counted_views
WHERE NOT is_document
GROUP BY ALL

SELECT topic, partition_no, count(*) AS records,
       count(*) FILTER (len(invalid_reasons) > 0) AS invalid,
       count(*) FILTER (len(invalid_reasons) = 0 AND len(refused_reasons) > 0) AS rejected,
       count(*) FILTER (len(invalid_reasons) = 0 AND len(refused_reasons) = 0) AS loaded
FROM screened_events
WHERE NOT is_document
GROUP BY ALL

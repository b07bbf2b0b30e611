WITH fields AS (
    SELECT entry.key AS field, entry.type, make_timestamp(epoch_us(appended_at)) AS seen
    FROM json_objects, json_each(doc) entry
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no, record_offset, field ORDER BY entry.id DESC) = 1
)
SELECT field,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS records, min(seen) AS first_seen, max(seen) AS last_seen,
       field IN ('_id', 'time_stamp', 'ip', 'user_agent', 'resolution', 'user_id_db', 'device_id',
                 'api_version', 'store_id', 'local_time', 'show_recommendation', 'current_url',
                 'referrer_url', 'email_address', 'recommendation', 'utm_source', 'utm_medium',
                 'collection', 'product_id', 'option') AS declared
FROM fields
GROUP BY ALL

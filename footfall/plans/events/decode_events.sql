SELECT topic, partition_no, record_offset, doc IS NULL AS malformed,
       doc ->> '$._id' AS _id,
       CASE WHEN json_type(doc, '$.time_stamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.time_stamp' AS BIGINT) END AS time_stamp,
       doc ->> '$.ip' AS ip,
       doc ->> '$.user_agent' AS user_agent,
       doc ->> '$.resolution' AS resolution,
       doc ->> '$.user_id_db' AS user_id_db,
       doc ->> '$.device_id' AS device_id,
       doc ->> '$.api_version' AS api_version,
       doc ->> '$.store_id' AS store_id,
       clock.local_time,
       doc ->> '$.show_recommendation' AS show_recommendation,
       doc ->> '$.current_url' AS current_url,
       doc ->> '$.referrer_url' AS referrer_url,
       doc ->> '$.email_address' AS email_address,
       doc ->> '$.recommendation' AS recommendation,
       doc ->> '$.utm_source' AS utm_source,
       doc ->> '$.utm_medium' AS utm_medium,
       doc ->> '$.collection' AS collection,
       doc ->> '$.product_id' AS product_id,
       CASE WHEN json_type(doc, '$.option') = 'ARRAY'
             AND list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.option[*]'))
            THEN from_json(doc -> '$.option', '[{"option_label": "VARCHAR", "option_id": "VARCHAR",
                                                 "value_label": "VARCHAR", "value_id": "VARCHAR"}]')
       END AS option
FROM json_objects
LEFT JOIN wall_clocks clock ON clock.text = (doc ->> '$.local_time')

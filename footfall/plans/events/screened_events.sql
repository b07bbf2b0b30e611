-- Records and documents alike, with the validity rules and the constraints that each breaks.
WITH both_kinds AS (
    SELECT false AS is_document, topic, partition_no, record_offset, time_stamp, ip, user_agent,
           store_id, local_time, current_url, referrer_url, product_id
    FROM decode_events
    UNION ALL
    SELECT true, NULL, NULL, NULL, time_stamp, ip, user_agent,
           store_id, clock.local_time, current_url, referrer_url, product_id
    FROM behavior_docs document
    LEFT JOIN wall_clocks clock ON clock.text = document.local_time
), numbered AS (
    SELECT *,
           try_cast(regexp_extract(product_id, '^ *([+-]?\d+) *$', 1) AS INTEGER)::BIGINT AS product_no,
           try_cast(regexp_extract(store_id, '^ *([+-]?\d+) *$', 1) AS INTEGER)::BIGINT AS store_no
    FROM both_kinds
)
SELECT *,
       list_filter([
           CASE WHEN product_id IS NULL THEN 'product_id' END,
           CASE WHEN local_time IS NULL OR epoch_us(local_time) % 1000000 <> 0 THEN 'local_time' END,
           CASE WHEN ip IS NULL OR NOT regexp_full_match(ip, '(\d{1,3}\.){3}\d{1,3}') THEN 'ip' END
       ], lambda reason: reason IS NOT NULL) AS invalid_reasons,
       list_filter([
           CASE WHEN product_no IS NULL THEN 'product_not_number'
                WHEN product_no NOT IN (SELECT product_id FROM dim_product_load) THEN 'product_unknown' END,
           CASE WHEN store_no IS NULL THEN 'store_not_number' END,
           CASE WHEN year(local_time) <> 2020 THEN 'date_unknown' END,
           CASE WHEN length(current_url) > 255 THEN 'current_url_long' END,
           CASE WHEN length(referrer_url) > 255 THEN 'referrer_url_long' END
       ], lambda reason: reason IS NOT NULL) AS refused_reasons
FROM numbered

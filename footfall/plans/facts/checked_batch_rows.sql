-- The distinct handed-over fact rows with their numbers and the rules they break.
SELECT *,
       try_cast(regexp_extract(product_id, '^ *([+-]?\d+) *$', 1) AS INTEGER)::BIGINT AS product_no,
       try_cast(regexp_extract(store_id, '^ *([+-]?\d+) *$', 1) AS INTEGER)::BIGINT AS store_no,
       list_filter([
           CASE WHEN id IS NULL OR length(id) > 100 THEN 'id_bad' END,
           CASE WHEN product_no IS NULL THEN 'product_not_number' END,
           CASE WHEN store_no IS NULL THEN 'store_not_number' END,
           CASE WHEN length(current_url) > 255 THEN 'current_url_long' END,
           CASE WHEN length(referrer_url) > 255 THEN 'referrer_url_long' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM (SELECT DISTINCT * FROM fact_batches)

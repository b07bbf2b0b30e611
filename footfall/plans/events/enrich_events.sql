SELECT * EXCLUDE (is_document, product_no, store_no, invalid_reasons, refused_reasons)
FROM keyed_events
WHERE NOT is_document

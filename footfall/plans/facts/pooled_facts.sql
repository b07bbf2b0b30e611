-- The stored facts, which have no batch_id, and the acceptable handed-over rows.
SELECT * FROM stored_facts
UNION ALL BY NAME
SELECT * EXCLUDE (product_no, store_no, reasons) REPLACE (product_no AS product_id, store_no AS store_id)
FROM checked_batch_rows
WHERE len(reasons) = 0

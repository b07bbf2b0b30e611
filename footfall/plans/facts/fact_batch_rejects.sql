SELECT * EXCLUDE (product_no, store_no) FROM checked_batch_rows WHERE len(reasons) > 0

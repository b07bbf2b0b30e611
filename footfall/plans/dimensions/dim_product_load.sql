SELECT product_id, product_name
FROM usable_entries
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_no DESC, entry_no DESC) = 1

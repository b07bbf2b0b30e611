WITH names AS (
    SELECT product_id, file_no, arg_max(product_name, entry_no) AS product_name
    FROM usable_entries GROUP BY ALL
), changes AS (
    SELECT product_id, product_name, file_no AS first_file
    FROM names
    QUALIFY product_name IS DISTINCT FROM lag(product_name) OVER (PARTITION BY product_id ORDER BY file_no)
)
SELECT *, lead(first_file) OVER (PARTITION BY product_id ORDER BY first_file) AS replaced_in_file
FROM changes

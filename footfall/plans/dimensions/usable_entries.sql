-- The entries of the dictionary files that have a whole number as key and a short enough name.
WITH objects AS (
    SELECT file_no, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM product_files
), entries AS (
    SELECT file_no, entry.id AS entry_no, entry.type, entry.value ->> '$' AS product_name,
           try_cast(regexp_extract(entry.key, '^ *([+-]?\d+) *$', 1) AS INTEGER)::BIGINT AS product_id
    FROM objects, json_each(doc) entry
    WHERE json_type(doc) = 'OBJECT'
)
SELECT * FROM entries
WHERE product_id IS NOT NULL AND type = 'VARCHAR' AND length(product_name) <= 100

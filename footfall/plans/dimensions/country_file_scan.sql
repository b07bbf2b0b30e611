WITH split AS (
    SELECT line_no,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM country_lines
    WHERE line_no > (SELECT min(line_no) FROM country_lines)
), typed AS (
    SELECT *, [try_cast(regexp_extract(field, '^[+-]?\d+$') AS INTEGER) FOR field IN f] AS n FROM split
)
SELECT line_no, f[1] AS name, f[2] AS alpha_2, f[3] AS alpha_3, n[4] AS numeric_code,
       f[5] AS iso_3166_2, f[6] AS region, f[7] AS sub_region, f[8] AS intermediate_region,
       n[9] AS region_code, n[10] AS sub_region_code, n[11] AS intermediate_region_code,
       len(f) <> 11 OR list_bool_or([f[i] IS NOT NULL AND n[i] IS NULL FOR i IN [4, 9, 10, 11]]) AS malformed
FROM typed

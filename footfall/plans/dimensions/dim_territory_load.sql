SELECT member_key AS territory_id, alpha_2 AS country_code, name AS country_name, iso_3166_2,
       region, sub_region, intermediate_region
FROM country_file_scan
JOIN member_hashes ON member = lower(alpha_2)
QUALIFY row_number() OVER (PARTITION BY member ORDER BY line_no) = 1
UNION ALL
SELECT -1, NULL, NULL, NULL, NULL, NULL, NULL

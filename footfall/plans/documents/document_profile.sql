WITH texts AS (SELECT * EXCLUDE (time_stamp, recommendation, option), true AS is_row FROM behavior_docs)
SELECT column_name, count(*) FILTER (is_row AND text IS NULL) AS null_values,
       count(*) FILTER (text = '') AS empty_values, count(DISTINCT text) AS distinct_values,
       max(length(text))::INTEGER AS max_length, count(*) FILTER (length(text) > 255) AS over_255
FROM (SELECT * FROM texts UNION ALL BY NAME SELECT false AS is_row)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (is_row))))
GROUP BY column_name

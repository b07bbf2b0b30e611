WITH disagreements AS (
    SELECT _id, count(*) AS messages,
           count(DISTINCT [COLUMNS(* EXCLUDE (_id, topic, partition_no, record_offset, malformed))]) > 1
               AS '\0'
    FROM decode_events
    WHERE _id IS NOT NULL
    GROUP BY _id
)
SELECT _id, messages, list(field ORDER BY field) AS changed_fields
FROM (UNPIVOT disagreements ON COLUMNS(* EXCLUDE (_id, messages)) INTO NAME field VALUE differs)
WHERE differs
GROUP BY ALL

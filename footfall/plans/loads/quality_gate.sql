WITH days AS (
    SELECT make_timestamp(epoch_us(appended_at))::DATE AS day, count(*) AS records,
           count(enriched.date_id) AS valid, count(*) FILTER (malformed) AS malformed,
           count(_id) - count(DISTINCT _id) AS repeated, count(reasons) AS rejected,
           count(*) FILTER (territory_id = -1) AS unknown_territory
    FROM topic_records
    JOIN decode_events USING (topic, partition_no, record_offset)
    LEFT JOIN enrich_events enriched USING (topic, partition_no, record_offset)
    LEFT JOIN constraint_rejects USING (topic, partition_no, record_offset)
    GROUP BY 1
)
SELECT day, check_name, rows_checked, rows_failed, 100 * rows_failed <= allowed * rows_checked AS passed
FROM days, (VALUES ('malformed', records, malformed, 2),
                   ('invalid', records, records - valid, 35),
                   ('repeated', records, repeated, 5),
                   ('rejected', valid, rejected, 15),
                   ('unknown_territory', valid, unknown_territory, 25)
           ) checks(check_name, rows_checked, rows_failed, allowed)

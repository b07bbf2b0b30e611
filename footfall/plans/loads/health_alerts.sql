SELECT 'ingestion_stalled' AS alert, concat_ws('/', topic, partition_no) AS subject,
       hour_start + INTERVAL 1 HOUR AS since, silent_hours AS amount
FROM topic_flow_monitor WHERE stalled
UNION ALL
SELECT 'offsets_lost', concat_ws('/', topic, partition_no, first_missing), resumed_at, missing_records
FROM offset_gaps WHERE missing_records >= 10
UNION ALL
SELECT 'consumer_behind', concat_ws('/', group_name, topic, partition_no), oldest_pending_at, pending_records
FROM consumer_lag WHERE pending_records > 1000
UNION ALL
SELECT 'quality_failed', check_name, day::TIMESTAMP, rows_failed
FROM quality_gate WHERE NOT passed
UNION ALL
SELECT 'job_failed', concat_ws('/', job_name, run_id),
       make_timestamp(min(epoch_us(ended_at)) FILTER (outcome = 'failed')), count(*) FILTER (outcome = 'failed')
FROM job_attempts
GROUP BY job_name, run_id
HAVING last(outcome ORDER BY ended_at, attempt_id) = 'failed' AND count(*) FILTER (outcome = 'succeeded') = 0

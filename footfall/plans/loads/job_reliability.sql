WITH runs AS (
    SELECT job_name, count(*) AS attempts, count(*) FILTER (outcome = 'failed') AS failures,
           CASE WHEN bool_or(outcome = 'succeeded') THEN 'succeeded'
                ELSE last(outcome ORDER BY ended_at, attempt_id) END AS outcome,
           min(epoch_us(started_at)) AS started, max(epoch_us(ended_at)) AS ended
    FROM job_attempts GROUP BY job_name, run_id
)
SELECT job_name, make_timestamp(started)::DATE AS day, count(*) AS runs, sum(attempts)::BIGINT AS attempts,
       count(*) FILTER (outcome = 'succeeded') AS succeeded,
       count(*) FILTER (outcome = 'succeeded' AND failures > 0) AS saved_by_retry,
       count(*) FILTER (outcome = 'failed') AS failed,
       max(ended // 1000000 - started // 1000000) AS longest_seconds
FROM runs GROUP BY ALL

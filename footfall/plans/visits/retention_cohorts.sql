WITH active AS (
    SELECT DISTINCT device_id, date_trunc('week', make_timestamp(time_stamp * 1000000))::DATE AS week
    FROM session_events
), cohorts AS (
    SELECT device_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active GROUP BY device_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, count(*) AS devices, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (device_id)
GROUP BY cohort_week, week, cohort_size

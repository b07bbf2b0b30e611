WITH received AS (
    SELECT batch_id, count(*) AS rows_received, sum(total_view)::BIGINT AS all_views
    FROM fact_batches GROUP BY batch_id
), once AS (
    SELECT batch_id, count(*) AS rows_distinct, sum(total_view)::BIGINT AS views
    FROM (SELECT DISTINCT * FROM fact_batches) GROUP BY batch_id
)
SELECT batch_id, rows_received, rows_distinct, views, all_views - views AS excess_views,
       rows_received > rows_distinct AS replayed,
       (sum(views) OVER (ORDER BY batch_id))::BIGINT AS running_views
FROM received JOIN once USING (batch_id)

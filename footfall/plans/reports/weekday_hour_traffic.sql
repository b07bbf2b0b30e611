WITH dated AS (SELECT * FROM stored_facts JOIN dim_date_load USING (date_id)),
grid AS (
    SELECT day_of_week, hour,
           count(*) FILTER (full_date BETWEEN (SELECT min(full_date) FROM dated)
                                          AND (SELECT max(full_date) FROM dated)) AS dates
    FROM dim_date_load GROUP BY day_of_week, hour
)
SELECT store_id, day_of_week, hour, coalesce(sum(total_view), 0)::BIGINT AS views,
       views / nullif(dates, 0) AS mean_views
FROM (SELECT *, unnest((SELECT list(DISTINCT store_id) FROM dated)) AS store_id FROM grid)
LEFT JOIN dated USING (store_id, day_of_week, hour)
GROUP BY store_id, day_of_week, hour, dates

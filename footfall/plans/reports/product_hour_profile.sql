WITH by_hour AS (
    SELECT product_id, map(list(hour), list(n)) AS sums
    FROM (
        SELECT product_id, hour, sum(total_view)::BIGINT AS n
        FROM stored_facts JOIN dim_date_load USING (date_id) GROUP BY ALL
    )
    GROUP BY product_id
)
SELECT product_id, [coalesce(sums[h::INTEGER], 0) FOR h IN range(24)] AS hourly_views,
       list_sum(hourly_views)::BIGINT AS views,
       (list_position(hourly_views, list_max(hourly_views)) - 1)::INTEGER AS peak_hour
FROM by_hour

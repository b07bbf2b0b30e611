WITH weeks AS (
    SELECT product_id, date_trunc('week', full_date)::DATE AS week_start, sum(total_view)::BIGINT AS views
    FROM stored_facts JOIN dim_date_load USING (date_id) GROUP BY ALL
)
SELECT this.*, coalesce(earlier.views, 0) AS previous_views,
       (this.views - earlier.views) / nullif(earlier.views, 0) AS growth,
       (sum(this.views) OVER (PARTITION BY this.product_id ORDER BY this.week_start))::BIGINT AS running_views
FROM weeks this
LEFT JOIN weeks earlier ON earlier.product_id = this.product_id AND earlier.week_start = this.week_start - 7

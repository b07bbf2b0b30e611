SELECT hour, browser_id, os_id, browser_name, os_name, sum(total_view)::BIGINT AS views,
       views / nullif(sum(views) OVER (PARTITION BY hour), 0) AS share
FROM stored_facts
JOIN dim_date_load USING (date_id)
LEFT JOIN stored_browsers USING (browser_id)
LEFT JOIN stored_systems USING (os_id)
GROUP BY 1, 2, 3, 4, 5

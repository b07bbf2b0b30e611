SELECT strftime(local_time, '%H%d%m%Y')::BIGINT AS date_id, local_time::DATE AS full_date,
       strftime(local_time, '%A') AS day_of_week, strftime(local_time, '%a') AS day_of_week_short,
       day(local_time)::INTEGER AS day_of_month, year(local_time)::INTEGER AS year,
       month(local_time)::INTEGER AS month, hour(local_time)::INTEGER AS hour, count(*) AS events
FROM screened_events
WHERE NOT is_document AND len(invalid_reasons) = 0 AND year(local_time) <> 2020
GROUP BY ALL

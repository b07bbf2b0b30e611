SELECT strftime(t, '%H%d%m%Y')::BIGINT AS date_id, t::DATE AS full_date,
       strftime(t, '%A') AS day_of_week, strftime(t, '%a') AS day_of_week_short,
       day(t)::INTEGER AS day_of_month, year(t)::INTEGER AS year, month(t)::INTEGER AS month,
       hour(t)::INTEGER AS hour
FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2021-01-01', INTERVAL 1 HOUR) hours(t)

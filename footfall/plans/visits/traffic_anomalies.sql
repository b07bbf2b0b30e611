WITH counted AS (
    SELECT store_id, (time_stamp - 1604620800) // 86400 AS day_no, count(*) AS n
    FROM behavior_docs
    WHERE store_id IS NOT NULL AND time_stamp BETWEEN 1604620800 AND 1609459199
    GROUP BY ALL
), filled AS (
    SELECT store_id, DATE '2020-11-06' + day_no::INTEGER AS day, coalesce(n, 0) AS events,
           median(events) OVER (PARTITION BY store_id) AS median_events
    FROM (SELECT store_id, unnest(range(56)) AS day_no FROM (SELECT DISTINCT store_id FROM counted))
    LEFT JOIN counted USING (store_id, day_no)
)
SELECT *, greatest(1, median(abs(events - median_events)) OVER (PARTITION BY store_id)) AS spread,
       (events - median_events) / spread AS score
FROM filled
QUALIFY abs(score) > 5

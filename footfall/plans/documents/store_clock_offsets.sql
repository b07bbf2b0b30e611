WITH offsets AS (
    SELECT store_id,
           floor((epoch(try_cast(local_time AS TIMESTAMP)) - time_stamp) / 900 + 0.5)::BIGINT * 15 AS minutes,
           count(*) AS n
    FROM behavior_docs
    WHERE time_stamp BETWEEN 946684800 AND 4102444799 AND local_time NOT LIKE '0000%'
      AND regexp_full_match(local_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
    GROUP BY 1, 2
    HAVING minutes IS NOT NULL
)
SELECT store_id, sum(n)::BIGINT AS events, usual AS offset_minutes, max(n) AS agreeing,
       coalesce(sum(n) FILTER (abs(minutes - usual) >= 1440), 0)::BIGINT AS far_off
FROM (SELECT *, first(minutes) OVER (PARTITION BY store_id ORDER BY n DESC, minutes) AS usual FROM offsets)
GROUP BY store_id, usual

WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS own_sessions
    FROM (SELECT DISTINCT device_id, session_no, product_id FROM human_views)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS sessions,
       count(*) * (SELECT count(DISTINCT (device_id, session_no)) FROM viewed)
           / (a.own_sessions * b.own_sessions) AS lift
FROM viewed a
JOIN viewed b USING (device_id, session_no)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.own_sessions, b.own_sessions
HAVING count(*) >= 3

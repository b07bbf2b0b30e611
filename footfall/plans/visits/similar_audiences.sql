WITH viewed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS audience
    FROM (SELECT DISTINCT device_id, product_id FROM human_views)
    QUALIFY audience >= 3
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_devices,
       count(*) / (a.audience + b.audience - count(*)) AS similarity
FROM viewed a
JOIN viewed b USING (device_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.audience, b.audience
HAVING 5 * count(*) >= a.audience + b.audience - count(*)

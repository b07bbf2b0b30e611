WITH windowed AS (
    SELECT make_timestamp((time_stamp // 21600 - unnest(range(4))) * 21600 * 1000000) AS window_start, product_id
    FROM decode_events
    WHERE collection = 'view_product_detail' AND product_id IS NOT NULL
      AND time_stamp BETWEEN 946684800 AND 4102444799
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id))::INTEGER AS place,
       product_id, count(*) AS views
FROM windowed
GROUP BY window_start, product_id
QUALIFY place <= 5

SELECT device_id, count(*) AS events, min(time_stamp) AS first_ts, max(time_stamp) AS last_ts,
       last(product_id ORDER BY time_stamp, product_id) FILTER (product_id IS NOT NULL) AS last_product_id,
       coalesce(last(collection ORDER BY time_stamp, collection)
                    FILTER (collection IN ('add_to_cart', 'purchase')) = 'add_to_cart', false) AS open_cart
FROM decode_events
WHERE device_id <> '' AND time_stamp BETWEEN 946684800 AND 4102444799
GROUP BY device_id

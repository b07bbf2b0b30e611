SELECT cart.topic, cart.partition_no, cart.record_offset, cart.device_id, cart.product_id,
       count(seen.time_stamp) AS views, max(cart.time_stamp - seen.time_stamp) AS seconds_to_cart
FROM timely_events cart
LEFT JOIN (SELECT * FROM timely_events WHERE collection = 'view_product_detail') seen
       ON seen.device_id = cart.device_id AND seen.product_id = cart.product_id
      AND seen.time_stamp BETWEEN cart.time_stamp - 1800 AND cart.time_stamp
WHERE cart.collection = 'add_to_cart' AND cart.product_id <> ''
GROUP BY ALL

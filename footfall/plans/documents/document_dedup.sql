SELECT lowest AS _id, time_stamp, device_id, collection, product_id, copies
FROM (SELECT * EXCLUDE (_id), min(_id) AS lowest, count(*) AS copies FROM behavior_docs GROUP BY ALL)

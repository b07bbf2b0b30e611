-- The product views of devices that are not crawlers.
SELECT device_id, session_no, product_id, time_stamp
FROM session_events
ANTI JOIN crawler_devices USING (device_id)
WHERE collection = 'view_product_detail' AND product_id <> ''

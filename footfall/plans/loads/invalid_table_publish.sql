SELECT time_stamp, ip, user_agent, store_no::INTEGER AS store_id, local_time, current_url, referrer_url,
       product_no::INTEGER AS product_id
FROM screened_events event
WHERE len(invalid_reasons) > 0
  AND greatest(0, length(ip), length(user_agent), length(current_url), length(referrer_url)) <= 250
  AND (event.store_id IS NULL OR store_no IS NOT NULL)
  AND (event.product_id IS NULL OR product_no IS NOT NULL)
  AND NOT is_document

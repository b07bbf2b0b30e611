-- One fact row for each accepted record or document.
SELECT is_document, topic, partition_no, record_offset,
       md5(concat(date_id, territory_id, product_no, browser_id, os_id, referrer_url, current_url)) AS id,
       product_no AS product_id, territory_id, date_id, os_id, browser_id, current_url, referrer_url,
       store_no AS store_id
FROM keyed_events
WHERE len(refused_reasons) = 0

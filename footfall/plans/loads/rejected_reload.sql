SELECT md5(concat(date_id, territory_id, product_no, browser_id, os_id, referrer_url, current_url)) AS id,
       product_no AS product_id, territory_id, date_id, os_id, browser_id, current_url, referrer_url,
       store_no AS store_id, count(*) AS total_view
FROM keyed_events
WHERE NOT is_document AND list_has_all(['date_unknown'], refused_reasons)
GROUP BY ALL

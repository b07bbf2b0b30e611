SELECT id, full_date, hour, day_of_week, product_id, product_name, country_code, country_name, region,
       browser_name, os_name, store_id, current_url, referrer_url, total_view
FROM stored_facts
LEFT JOIN dim_date_load USING (date_id)
LEFT JOIN dim_product_load USING (product_id)
LEFT JOIN dim_territory_load USING (territory_id)
LEFT JOIN stored_browsers USING (browser_id)
LEFT JOIN stored_systems USING (os_id)

WITH checks(table_name, rows_checked, failures) AS (
    SELECT 'dim_date', count(*),
           MAP {'key_repeated': count_if(copies > 1),
                'date_id_missing': count_if(date_id IS NULL),
                'day_of_week_long': count_if(length(day_of_week) > 10),
                'day_of_week_short_long': count_if(length(day_of_week_short) > 10)}
    FROM (SELECT *, count(*) OVER (PARTITION BY date_id) AS copies FROM dim_date_load)
    UNION ALL
    SELECT 'dim_territory', count(*),
           MAP {'key_repeated': count_if(copies > 1),
                'territory_id_missing': count_if(territory_id IS NULL),
                'country_code_long': count_if(length(country_code) > 10),
                'country_name_long': count_if(length(country_name) > 100),
                'iso_3166_2_long': count_if(length(iso_3166_2) > 30),
                'region_long': count_if(length(region) > 100),
                'sub_region_long': count_if(length(sub_region) > 100),
                'intermediate_region_long': count_if(length(intermediate_region) > 100)}
    FROM (SELECT *, count(*) OVER (PARTITION BY territory_id) AS copies FROM dim_territory_load)
    UNION ALL
    SELECT 'dim_product', count(*),
           MAP {'key_repeated': count_if(copies > 1),
                'product_id_missing': count_if(product_id IS NULL),
                'product_name_long': count_if(length(product_name) > 100)}
    FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS copies FROM dim_product_load)
    UNION ALL
    SELECT 'dim_browser', count(*),
           MAP {'key_repeated': count_if(copies > 1),
                'browser_id_missing': count_if(browser_id IS NULL),
                'browser_name_long': count_if(length(browser_name) > 100)}
    FROM (SELECT *, count(*) OVER (PARTITION BY browser_id) AS copies FROM stored_browsers)
    UNION ALL
    SELECT 'dim_os', count(*),
           MAP {'key_repeated': count_if(copies > 1),
                'os_id_missing': count_if(os_id IS NULL),
                'os_name_long': count_if(length(os_name) > 100)}
    FROM (SELECT *, count(*) OVER (PARTITION BY os_id) AS copies FROM stored_systems)
    UNION ALL
    SELECT 'fact_view', count(*),
           MAP {'key_repeated': count_if(copies > 1),
                'id_missing': count_if(id IS NULL),
                'date_id_missing': count_if(date_id IS NULL),
                'territory_id_missing': count_if(territory_id IS NULL),
                'product_id_missing': count_if(product_id IS NULL),
                'browser_id_missing': count_if(browser_id IS NULL),
                'os_id_missing': count_if(os_id IS NULL),
                'store_id_missing': count_if(store_id IS NULL),
                'total_view_missing': count_if(total_view IS NULL),
                'id_long': count_if(length(id) > 100),
                'current_url_long': count_if(length(current_url) > 255),
                'referrer_url_long': count_if(length(referrer_url) > 255),
                'date_id_unknown': count_if(date_id NOT IN (SELECT date_id FROM dim_date_load)),
                'territory_id_unknown':
                    count_if(territory_id NOT IN (SELECT territory_id FROM dim_territory_load)),
                'product_id_unknown':
                    count_if(product_id NOT IN (SELECT product_id FROM dim_product_load)),
                'browser_id_unknown':
                    count_if(browser_id NOT IN (SELECT browser_id FROM stored_browsers)),
                'os_id_unknown': count_if(os_id NOT IN (SELECT os_id FROM stored_systems))}
    FROM (
        SELECT *, count(*) OVER (PARTITION BY product_id, territory_id, date_id, os_id, browser_id,
                                              current_url, referrer_url, store_id) AS copies
        FROM stored_facts
    )
)
SELECT table_name, key AS rule, rows_checked, coalesce(value, 0)::BIGINT AS rows_failed
FROM (SELECT table_name, rows_checked, unnest(map_entries(failures), recursive := true) FROM checks)

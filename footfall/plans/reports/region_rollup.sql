SELECT CASE grouping(region, sub_region, country_code)
            WHEN 0 THEN 'country' WHEN 1 THEN 'sub_region' WHEN 3 THEN 'region' ELSE 'all' END AS level,
       region, sub_region, country_code, sum(total_view)::BIGINT AS views,
       count(DISTINCT product_id) AS products,
       views / (SELECT nullif(sum(total_view), 0) FROM stored_facts) AS share
FROM stored_facts
LEFT JOIN dim_territory_load USING (territory_id)
GROUP BY ROLLUP (region, sub_region, country_code)
HAVING count(*) > 0

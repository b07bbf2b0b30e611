-- The number of rows in each of the three static dimensions.
SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date_load
UNION ALL SELECT 'dim_territory', count(*) FROM dim_territory_load
UNION ALL SELECT 'dim_product', count(*) FROM dim_product_load

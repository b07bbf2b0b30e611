SELECT * FROM static_table_sizes
UNION ALL SELECT unnest(['dim_browser', 'dim_os', 'fact_view', 'invalid_table']), 0

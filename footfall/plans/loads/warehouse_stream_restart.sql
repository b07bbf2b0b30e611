SELECT *, NULL::BIGINT AS total_view FROM static_table_sizes
UNION ALL SELECT 'dim_browser', count(DISTINCT browser_id), NULL FROM enrich_events
UNION ALL SELECT 'dim_os', count(DISTINCT os_id), NULL FROM enrich_events
UNION ALL SELECT 'fact_view', count(*), coalesce(sum(total_view), 0)::BIGINT FROM warehouse_stream_load
UNION ALL SELECT 'invalid_table', count(*), NULL FROM invalid_table_load
UNION ALL SELECT 'rejected_table', count(*), NULL FROM constraint_rejects

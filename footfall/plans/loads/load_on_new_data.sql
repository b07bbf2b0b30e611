WITH pooled AS (
    SELECT *, true AS is_stored FROM stored_facts
    UNION ALL BY NAME
    SELECT counted_views.*, 1 AS total_view, false AS is_stored
    FROM counted_views
    LEFT JOIN (SELECT * FROM latest_positions WHERE group_name = 'loader') USING (topic, partition_no)
    WHERE NOT is_document AND (next_offset IS NULL OR record_offset >= next_offset)
)
SELECT coalesce(min(id) FILTER (is_stored), min(id)) AS id, product_id, territory_id, date_id, os_id,
       browser_id, current_url, referrer_url, store_id, sum(total_view)::BIGINT AS total_view
FROM pooled
GROUP BY ALL

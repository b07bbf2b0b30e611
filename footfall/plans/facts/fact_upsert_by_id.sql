SELECT * EXCLUDE (batch_id, total_view), (sum(total_view) OVER (PARTITION BY id))::BIGINT AS total_view
FROM pooled_facts
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY batch_id NULLS FIRST, product_id, territory_id, date_id, os_id, browser_id,
             current_url NULLS FIRST, referrer_url NULLS FIRST, store_id
) = 1

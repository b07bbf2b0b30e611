WITH hosts AS (
    SELECT store_id, total_view,
           nullif(lower(regexp_extract(string_split(referrer_url, '/')[3], '^[^:?#]*')), '') AS referrer_host,
           lower(regexp_extract(string_split(current_url, '/')[3], '^[^:?#]*')) AS own_host
    FROM stored_facts
)
SELECT store_id,
       CASE WHEN referrer_host IS NULL THEN 'direct' WHEN referrer_host = own_host THEN 'internal'
            ELSE 'external' END AS kind,
       referrer_host, sum(total_view)::BIGINT AS views,
       views / nullif(sum(views) OVER (PARTITION BY store_id), 0) AS share
FROM hosts
GROUP BY 1, 2, 3

WITH RECURSIVE ends AS (SELECT DISTINCT unnest([source, target]) AS page FROM page_moves),
reached(page, depth) USING KEY (page) AS (
    SELECT page, 0 FROM ends WHERE regexp_full_match(page, 'https?://[^/]*/?')
    UNION ALL
    SELECT DISTINCT target, depth + 1
    FROM reached JOIN page_moves ON source = page
    WHERE target NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, depth FROM ends LEFT JOIN reached USING (page)

-- How often visitors moved from one page to another page of the same host.
SELECT source, target, count(*) AS moves
FROM (
    SELECT regexp_extract(referrer_url, '^[^?#]*') AS source, regexp_extract(current_url, '^[^?#]*') AS target
    FROM behavior_docs
)
WHERE regexp_matches(source, '^https?://') AND regexp_matches(target, '^https?://')
  AND string_split(source, '/')[3] = string_split(target, '/')[3] AND source <> target
GROUP BY ALL

WITH hosts AS (
    SELECT *, string_split(host, '.')[-1] AS raw_code, lower(regexp_extract(raw_code, '^[^:?#]*')) AS clean_code
    FROM (SELECT string_split(current_url, '/')[3] AS host, count(*) AS events FROM behavior_docs GROUP BY 1)
)
SELECT host, raw_code, clean_code, coalesce(raw.territory_id, -1) AS territory_id,
       coalesce(clean.territory_id, -1) AS clean_territory_id, events
FROM hosts
LEFT JOIN dim_territory_load raw ON lower(raw.country_code) = raw_code
LEFT JOIN dim_territory_load clean ON lower(clean.country_code) = clean_code

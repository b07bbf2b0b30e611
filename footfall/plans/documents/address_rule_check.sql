SELECT store_id, count(*) AS documents, count(*) FILTER (email_address <> '') AS mail_given,
       count(*) FILTER (email_address <> '' AND NOT regexp_full_match(
           email_address, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')) AS mail_bad,
       count(*) FILTER (has_shape IS NOT true) AS ip_bad_shape,
       count(*) FILTER (has_shape AND list_max(try_cast(string_split(ip, '.') AS INTEGER[])) > 255)
           AS ip_out_of_range
FROM (SELECT *, regexp_full_match(ip, '(\d{1,3}\.){3}\d{1,3}') AS has_shape FROM behavior_docs)
GROUP BY store_id

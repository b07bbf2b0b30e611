WITH RECURSIVE claims AS (
    SELECT DISTINCT device_id,
           unnest(['account ' || nullif(user_id_db, ''),
                   'mail ' || nullif(lower(trim(email_address, ' ')), '')]) AS identifier
    FROM behavior_docs WHERE device_id <> ''
), links AS (
    SELECT DISTINCT a.device_id AS near, b.device_id AS far FROM claims a JOIN claims b USING (identifier)
), reached(device_id, origin) AS (
    SELECT DISTINCT device_id, device_id FROM claims
    UNION
    SELECT far, origin FROM reached JOIN links ON near = device_id WHERE origin < far
)
SELECT device_id, min(origin) AS visitor_id, count(*) OVER (PARTITION BY min(origin)) AS devices
FROM reached
GROUP BY device_id

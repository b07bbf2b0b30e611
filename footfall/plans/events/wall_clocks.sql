-- The readable local_time texts of messages and documents, with the time they name.
SELECT text, try_cast(rtrim(text, 'Z') AS TIMESTAMP) AS local_time
FROM (SELECT doc ->> '$.local_time' AS text FROM json_objects UNION SELECT local_time FROM behavior_docs)
WHERE regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?Z?')
  AND text NOT LIKE '0000%'

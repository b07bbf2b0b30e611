-- Every record, with its payload as JSON in doc if it is one complete UTF-8 object.
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text::JSON END END AS doc
FROM (SELECT *, try(decode(payload)) AS text FROM topic_records)

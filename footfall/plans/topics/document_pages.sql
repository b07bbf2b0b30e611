SELECT (row_no - 1) // 1000 AS page_no, min(_id) AS first_id, max(_id) AS last_id, count(*) AS documents
FROM (SELECT _id, row_number() OVER (ORDER BY _id) AS row_no FROM behavior_docs)
GROUP BY ALL

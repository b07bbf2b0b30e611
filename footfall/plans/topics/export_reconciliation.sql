WITH sent AS (
    SELECT doc ->> '$._id' AS _id, count(*) AS n, count(DISTINCT payload) AS different
    FROM json_objects GROUP BY 1 HAVING _id IS NOT NULL
)
SELECT _id, coalesce(n, 0) AS messages, coalesce(different, 0) AS versions,
       CASE WHEN document._id IS NULL THEN 'topic_only' WHEN n IS NULL THEN 'missing'
            WHEN n = 1 THEN 'once' ELSE 'repeated' END AS status
FROM behavior_docs document
FULL JOIN sent USING (_id)

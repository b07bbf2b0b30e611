WITH backlog AS (
    SELECT topic, partition_no, greatest(next_offset, min(record_offset)) AS start,
           greatest(0, max(record_offset) + 1 - greatest(next_offset, min(record_offset))) AS lag
    FROM topic_records
    LEFT JOIN (SELECT * FROM latest_positions WHERE group_name = 'loader') USING (topic, partition_no)
    GROUP BY topic, partition_no, next_offset
), numbered AS (
    SELECT *, unnest(range(batches::BIGINT)) AS batch_no
    FROM (SELECT *, (sum(lag) OVER (PARTITION BY topic) + 999) // 1000 AS batches FROM backlog)
), ranges AS (
    SELECT topic, batch_no, partition_no, (start + lag::HUGEINT * batch_no // batches)::BIGINT AS from_offset,
           (start + lag::HUGEINT * (batch_no + 1) // batches)::BIGINT AS until_offset
    FROM numbered
)
SELECT topic, batch_no, partition_no, from_offset, until_offset, count(*) AS records,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes
FROM ranges JOIN topic_records USING (topic, partition_no)
WHERE record_offset >= from_offset AND record_offset < until_offset
GROUP BY ALL

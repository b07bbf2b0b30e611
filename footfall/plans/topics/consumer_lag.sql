SELECT group_name, topic, partition_no, next_offset AS committed_offset,
       max(record_offset) + 1 AS end_offset,
       greatest(0, max(record_offset) + 1 - greatest(next_offset, min(record_offset))) AS offset_lag,
       count(*) FILTER (next_offset IS NULL OR record_offset >= next_offset) AS pending_records,
       make_timestamp(min(epoch_us(appended_at)) FILTER (next_offset IS NULL OR record_offset >= next_offset))
           AS oldest_pending_at
FROM topic_records
JOIN (SELECT DISTINCT group_name, topic FROM group_commits) USING (topic)
LEFT JOIN latest_positions USING (group_name, topic, partition_no)
GROUP BY group_name, topic, partition_no, next_offset

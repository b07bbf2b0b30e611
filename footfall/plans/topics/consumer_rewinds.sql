SELECT group_name, topic, partition_no, commit_id, make_timestamp(epoch_us(committed_at)) AS committed_at,
       lag(next_offset) OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_id)
           AS previous_offset,
       next_offset, previous_offset - next_offset AS offsets_back
FROM group_commits
QUALIFY previous_offset IS NOT NULL AND (next_offset IS NULL OR next_offset < previous_offset)

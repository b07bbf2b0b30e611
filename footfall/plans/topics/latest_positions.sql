-- Each group's last commit for each partition.
SELECT group_name, topic, partition_no, next_offset
FROM group_commits
QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_id DESC) = 1

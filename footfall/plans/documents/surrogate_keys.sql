SELECT dimension, member, member_key, count(*) OVER (PARTITION BY dimension, member_key) > 1 AS collides
FROM (
    SELECT 'territory' AS dimension, raw_code AS member FROM url_territories
    UNION SELECT 'browser', browser_name FROM user_agent_families
    UNION SELECT 'os', os_name FROM user_agent_families
)
JOIN member_hashes USING (member)

SELECT agent.*, count(*) AS events
FROM behavior_docs document
JOIN agent_families agent ON agent.user_agent IS NOT DISTINCT FROM document.user_agent
GROUP BY ALL

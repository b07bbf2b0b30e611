-- The valid screened events with their dimension keys and filled-in URLs.
SELECT event.* REPLACE (coalesce(current_url, 'Undefine') AS current_url,
                        coalesce(referrer_url, 'Undefine') AS referrer_url),
       coalesce(territory.territory_id, -1) AS territory_id,
       strftime(local_time, '%H%d%m%Y')::BIGINT AS date_id,
       browser_name, browser.member_key AS browser_id, os_name, os.member_key AS os_id
FROM screened_events event
LEFT JOIN dim_territory_load territory
       ON lower(territory.country_code) = string_split(string_split(event.current_url, '/')[3], '.')[-1]
JOIN agent_families agent ON agent.user_agent IS NOT DISTINCT FROM event.user_agent
JOIN member_hashes browser ON browser.member = browser_name
JOIN member_hashes os ON os.member = os_name
WHERE len(invalid_reasons) = 0

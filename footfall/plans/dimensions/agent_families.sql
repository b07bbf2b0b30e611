-- The families of every user agent in the messages and the documents.
SELECT user_agent,
       CASE WHEN contains(user_agent, 'Edg/') THEN 'Edge'
            WHEN contains(user_agent, 'OPR/') THEN 'Opera'
            WHEN contains(user_agent, 'SamsungBrowser/') THEN 'Samsung Internet'
            WHEN contains(user_agent, 'CriOS/') THEN 'Chrome Mobile iOS'
            WHEN contains(user_agent, 'Firefox/') THEN 'Firefox'
            WHEN contains(user_agent, 'Chrome/') AND contains(user_agent, 'Mobile') THEN 'Chrome Mobile'
            WHEN contains(user_agent, 'Chrome/') THEN 'Chrome'
            WHEN contains(user_agent, 'Safari/') AND contains(user_agent, 'Mobile') THEN 'Mobile Safari'
            WHEN contains(user_agent, 'Safari/') THEN 'Safari'
            WHEN contains(user_agent, 'Trident/') THEN 'IE'
            ELSE 'Other' END AS browser_name,
       CASE WHEN contains(user_agent, 'iPhone') OR contains(user_agent, 'iPad') THEN 'iOS'
            WHEN contains(user_agent, 'Android') THEN 'Android'
            WHEN contains(user_agent, 'Windows NT') THEN 'Windows'
            WHEN contains(user_agent, 'CrOS') THEN 'Chrome OS'
            WHEN contains(user_agent, 'Mac OS X') THEN 'Mac OS X'
            WHEN contains(user_agent, 'Ubuntu') THEN 'Ubuntu'
            WHEN contains(user_agent, 'Linux') THEN 'Linux'
            ELSE 'Other' END AS os_name
FROM (SELECT doc ->> '$.user_agent' AS user_agent FROM json_objects UNION SELECT user_agent FROM behavior_docs)

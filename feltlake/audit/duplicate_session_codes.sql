SELECT session_key, count(*) AS copies
FROM (SELECT nullif(lower(rtrim(session_code, ' ')), '') AS session_key FROM game_sessions)
WHERE session_key IS NOT NULL
GROUP BY session_key
HAVING count(*) >= 2

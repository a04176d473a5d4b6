SELECT session_id, session_code
FROM game_sessions
WHERE session_id NOT IN (SELECT session_id FROM game_hands)

WITH merged AS (
    SELECT session_id, min(session_id) OVER same_code AS survivor
    FROM game_sessions
    WHERE nullif(lower(rtrim(session_code, ' ')), '') IS NOT NULL
    WINDOW same_code AS (PARTITION BY nullif(lower(rtrim(session_code, ' ')), ''))
    QUALIFY count(*) OVER same_code > 1
)
SELECT 'session' AS entity, session_id AS old_id, survivor AS new_id, survivor AS session_id
FROM merged
UNION ALL
SELECT 'player', player_id,
       CASE WHEN name_key IS NULL THEN player_id
            ELSE min(player_id) OVER (PARTITION BY survivor, name_key) END,
       survivor
FROM (SELECT *, nullif(lower(rtrim(player_name, ' ')), '') AS name_key FROM session_players)
JOIN merged USING (session_id)
UNION ALL
SELECT 'hand', hand_id,
       CASE WHEN hand_number IS NULL THEN hand_id
            ELSE min(hand_id) OVER (PARTITION BY survivor, hand_number) END,
       survivor
FROM game_hands JOIN merged USING (session_id)

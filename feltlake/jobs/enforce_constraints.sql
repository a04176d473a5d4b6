WITH globals AS (
    SELECT global_player_id AS row_id,
           CASE WHEN EXISTS (
               FROM global_players older
               WHERE older.global_player_id < g.global_player_id
                 AND nullif(lower(rtrim(older.player_name, ' ')), '')
                   = nullif(lower(rtrim(g.player_name, ' ')), '')
           ) THEN 'duplicate_key' END AS reason
    FROM global_players g
), sessions AS (
    SELECT session_id AS row_id,
           CASE WHEN EXISTS (
               FROM game_sessions older
               WHERE older.session_id < s.session_id
                 AND nullif(lower(rtrim(older.session_code, ' ')), '')
                   = nullif(lower(rtrim(s.session_code, ' ')), '')
           ) THEN 'duplicate_key' END AS reason
    FROM game_sessions s
), players AS (
    SELECT player_id AS row_id,
           CASE WHEN session_id NOT IN (SELECT row_id FROM sessions WHERE reason IS NULL)
                THEN 'no_session'
                WHEN global_player_id IS NOT NULL
                 AND global_player_id NOT IN (SELECT row_id FROM globals WHERE reason IS NULL)
                THEN 'no_global_player' END AS reason
    FROM session_players
), hands AS (
    SELECT hand_id AS row_id,
           CASE WHEN session_id NOT IN (SELECT row_id FROM sessions WHERE reason IS NULL)
                THEN 'no_session' END AS reason
    FROM game_hands
), entries AS (
    SELECT table_name, entry_id AS row_id,
           CASE WHEN hand_id NOT IN (SELECT row_id FROM hands WHERE reason IS NULL)
                THEN 'no_hand'
                WHEN player_id NOT IN (SELECT row_id FROM players WHERE reason IS NULL)
                THEN 'no_player' END AS reason
    FROM (
        SELECT 'hand_actions' AS table_name, action_id AS entry_id, hand_id, player_id
        FROM hand_actions
        UNION ALL SELECT 'hand_results', result_id, hand_id, player_id FROM hand_results
    )
)
SELECT *
FROM (
    SELECT * FROM entries
    UNION ALL SELECT 'global_players', * FROM globals
    UNION ALL SELECT 'game_sessions', * FROM sessions
    UNION ALL SELECT 'session_players', * FROM players
    UNION ALL SELECT 'game_hands', * FROM hands
)
WHERE reason IS NOT NULL

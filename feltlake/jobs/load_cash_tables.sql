WITH supplied AS (
    SELECT DISTINCT * FROM session_terms WHERE nullif(lower(rtrim(kind, ' ')), '') = 'cash'
), headers AS (
    SELECT *,
           CASE WHEN session_id IS NULL THEN 'missing_key'
                WHEN session_id NOT IN (SELECT session_id FROM game_sessions) THEN 'unknown_session'
                WHEN terms_id > min(terms_id) OVER (PARTITION BY session_id) THEN 'duplicate_key'
                ELSE 'loaded' END AS outcome
    FROM supplied
)
SELECT 'header' AS entity, terms_id AS source_id, session_id, outcome
FROM headers
UNION ALL
SELECT 'rebuy', rebuy_id, session_id,
       CASE WHEN session_id IS NULL OR player_id IS NULL THEN 'missing_key'
            WHEN session_id NOT IN (SELECT session_id FROM headers WHERE outcome = 'loaded')
            THEN 'no_header'
            WHEN player_id NOT IN (SELECT player_id FROM session_players) THEN 'unknown_player'
            ELSE 'loaded' END
FROM (SELECT DISTINCT * FROM cash_rebuys)

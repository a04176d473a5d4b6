WITH counts AS (
    VALUES (1, 'Sessions', (SELECT count(*) FROM game_sessions)),
           (2, 'Players', (SELECT count(*) FROM session_players)),
           (3, 'Hands', (SELECT count(*) FROM game_hands)),
           (4, 'Actions', (SELECT count(*) FROM hand_actions)),
           (5, 'Results', (SELECT count(*) FROM hand_results)),
           (6, 'GlobalPlayers', (SELECT count(*) FROM global_players))
), checks AS (
    SELECT 1 AS position, 'SessionsWithNoHands' AS check_name, count(*) AS anomaly_count
    FROM game_sessions
    WHERE session_id NOT IN (SELECT session_id FROM game_hands)
    UNION ALL
    SELECT 2, 'HandsWithNoActions', count(*)
    FROM game_hands
    WHERE hand_id NOT IN (SELECT hand_id FROM hand_actions)
    UNION ALL
    SELECT 3, 'HandsWithNoResults', count(*)
    FROM game_hands
    WHERE hand_id NOT IN (SELECT hand_id FROM hand_results)
    UNION ALL
    SELECT 4, 'MultipleWinners', count(*)
    FROM (SELECT hand_id, count(*) AS winners FROM hand_results WHERE is_winner GROUP BY hand_id)
    WHERE winners >= 2 AND hand_id IN (SELECT hand_id FROM game_hands)
    UNION ALL
    SELECT 5, 'ActionsMissingPlayer', count(*)
    FROM hand_actions
    WHERE player_id NOT IN (SELECT player_id FROM session_players)
    UNION ALL
    SELECT 6, 'ResultsMissingPlayer', count(*)
    FROM hand_results
    WHERE player_id NOT IN (SELECT player_id FROM session_players)
    UNION ALL
    SELECT 7, 'PlayersWithoutGlobal', count(*)
    FROM session_players
    WHERE global_player_id IS NULL
       OR global_player_id NOT IN (SELECT global_player_id FROM global_players)
)
SELECT 'log' AS section,
       row_number() OVER (ORDER BY log_time DESC, run_id, check_name, log_id)::INT AS position,
       check_name AS name, anomaly_count AS value, run_id, log_time
FROM validation_log
QUALIFY position <= 10
UNION ALL SELECT 'counts', *, NULL, NULL FROM counts
UNION ALL SELECT 'checks', *, NULL, NULL FROM checks
UNION ALL
SELECT 'backlog', 1, 'StagingPending', count(*), NULL, NULL FROM lake_documents WHERE NOT processed

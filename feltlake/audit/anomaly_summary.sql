SELECT 'SessionsWithNoHands' AS check_name, count(*) AS anomaly_count
FROM game_sessions
WHERE session_id NOT IN (SELECT session_id FROM game_hands)
UNION ALL
SELECT 'HandsWithNoActions', count(*)
FROM game_hands
WHERE hand_id NOT IN (SELECT hand_id FROM hand_actions)
UNION ALL
SELECT 'HandsWithNoResults', count(*)
FROM game_hands
WHERE hand_id NOT IN (SELECT hand_id FROM hand_results)
UNION ALL
SELECT 'MultipleWinners', count(*)
FROM (SELECT hand_id, count(*) AS winners FROM hand_results WHERE is_winner GROUP BY hand_id)
WHERE winners >= 2 AND hand_id IN (SELECT hand_id FROM game_hands)
UNION ALL
SELECT 'ActionsMissingPlayer', count(*)
FROM hand_actions
WHERE player_id NOT IN (SELECT player_id FROM session_players)
UNION ALL
SELECT 'ResultsMissingPlayer', count(*)
FROM hand_results
WHERE player_id NOT IN (SELECT player_id FROM session_players)
UNION ALL
SELECT 'PlayersWithoutGlobal', count(*)
FROM session_players
WHERE global_player_id IS NULL
   OR global_player_id NOT IN (SELECT global_player_id FROM global_players)

SELECT 'SessionsWithNoHands' AS check_name, session_id AS row_id, NULL::VARCHAR AS lake,
       session_code AS label, NULL::BIGINT AS detail
FROM game_sessions
WHERE session_id NOT IN (SELECT session_id FROM game_hands)
UNION ALL
SELECT 'HandsWithNoActions', hand_id, NULL, NULL, hand_number
FROM game_hands
WHERE hand_id NOT IN (SELECT hand_id FROM hand_actions)
UNION ALL
SELECT 'HandsWithNoResults', hand_id, NULL, NULL, hand_number
FROM game_hands
WHERE hand_id NOT IN (SELECT hand_id FROM hand_results)
UNION ALL
SELECT 'MultipleWinners', hand_id, NULL, NULL, winners
FROM (SELECT hand_id, count(*) AS winners FROM hand_results WHERE is_winner GROUP BY hand_id)
WHERE winners >= 2 AND hand_id IN (SELECT hand_id FROM game_hands)
UNION ALL
SELECT 'ActionsMissingPlayer', action_id, NULL, NULL, hand_id
FROM hand_actions
WHERE player_id NOT IN (SELECT player_id FROM session_players)
UNION ALL
SELECT 'ResultsMissingPlayer', result_id, NULL, NULL, hand_id
FROM hand_results
WHERE player_id NOT IN (SELECT player_id FROM session_players)
UNION ALL
SELECT 'PlayersWithoutGlobal', player_id, NULL, player_name, NULL
FROM session_players
WHERE global_player_id IS NULL
   OR global_player_id NOT IN (SELECT global_player_id FROM global_players)
UNION ALL
SELECT 'DuplicateSessionCodes', NULL, NULL, session_key, count(*)
FROM (SELECT nullif(lower(rtrim(session_code, ' ')), '') AS session_key FROM game_sessions)
WHERE session_key IS NOT NULL
GROUP BY session_key
HAVING count(*) >= 2
UNION ALL
SELECT 'DuplicateFileHashes', NULL, lake, sha256_hash, count(*)
FROM lake_documents
GROUP BY lake, sha256_hash
HAVING count(*) >= 2

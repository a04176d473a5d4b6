SELECT result_id, hand_id
FROM hand_results
WHERE player_id NOT IN (SELECT player_id FROM session_players)

SELECT hand_id, winners
FROM (SELECT hand_id, count(*) AS winners FROM hand_results WHERE is_winner GROUP BY hand_id)
WHERE winners >= 2 AND hand_id IN (SELECT hand_id FROM game_hands)

SELECT hand_id, hand_number
FROM game_hands
WHERE hand_id NOT IN (SELECT hand_id FROM hand_actions)

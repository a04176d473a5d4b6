SELECT action_id, hand_id
FROM hand_actions
WHERE player_id NOT IN (SELECT player_id FROM session_players)

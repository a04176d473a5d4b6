SELECT player_id, player_name
FROM session_players
WHERE global_player_id IS NULL
   OR global_player_id NOT IN (SELECT global_player_id FROM global_players)

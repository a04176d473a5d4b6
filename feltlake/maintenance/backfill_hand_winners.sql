WITH winners AS (
    SELECT DISTINCT hand_id, session_id, player_id
    FROM hand_results JOIN session_players USING (player_id)
    WHERE is_winner
)
SELECT hand_id,
       CASE WHEN count(player_id) = 1 THEN max(player_id) END AS winner_id,
       count(player_id)::INT AS n_winners
FROM game_hands LEFT JOIN winners USING (hand_id, session_id)
GROUP BY hand_id

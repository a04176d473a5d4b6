WITH played AS (
    SELECT hand_id,
           list(struct_pack(player_name, street, action_type, amount)
                ORDER BY action_order NULLS FIRST, action_id) AS entries
    FROM hand_actions
    GROUP BY hand_id
), settled AS (
    SELECT hand_id,
           list(struct_pack(player_name, hand_rank, is_winner, winnings) ORDER BY result_id)
               AS entries
    FROM hand_results LEFT JOIN session_players USING (player_id)
    GROUP BY hand_id
)
SELECT hand_id, hand_number, pot_size, session_code, lake,
       date_trunc('month', start_time)::DATE AS start_month,
       coalesce(played.entries, []) AS actions,
       coalesce(settled.entries, []) AS results
FROM game_hands
LEFT JOIN game_sessions USING (session_id)
LEFT JOIN played USING (hand_id)
LEFT JOIN settled USING (hand_id)

WITH hands AS (
    SELECT hand_id, session_id,
           row_number() OVER (PARTITION BY session_id ORDER BY hand_number NULLS LAST, hand_id)::INT
               AS hand_seq
    FROM game_hands JOIN game_sessions USING (session_id)
    WHERE lake = 'Tournaments'
), put_in AS (
    SELECT hand_id, player_id, sum(amount) AS wagered FROM hand_actions GROUP BY ALL
), taken AS (
    SELECT hand_id, player_id, sum(winnings) AS won FROM hand_results GROUP BY ALL
), stacks AS (
    SELECT hand_id, player_id, session_id, hand_seq,
           (coalesce(won, 0) - coalesce(wagered, 0))::DECIMAL(28, 2) AS net,
           (starting_chips
            + sum(net) OVER (PARTITION BY player_id ORDER BY hand_seq))::DECIMAL(28, 2)
               AS stack_after
    FROM hands
    JOIN session_players USING (session_id)
    LEFT JOIN put_in USING (hand_id, player_id)
    LEFT JOIN taken USING (hand_id, player_id)
)
SELECT *,
       CASE WHEN stack_after IS NOT NULL
            THEN rank() OVER (PARTITION BY hand_id ORDER BY stack_after DESC NULLS LAST)::INT
       END AS chip_rank
FROM stacks

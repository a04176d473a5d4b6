WITH acted AS (
    SELECT hand_id, count(*) AS n FROM hand_actions GROUP BY hand_id
), settled AS (
    SELECT hand_id, count(*) AS n, count(*) FILTER (WHERE is_winner) AS won
    FROM hand_results
    GROUP BY hand_id
)
SELECT hand_id, session_id,
       coalesce(acted.n, 0) AS n_actions,
       coalesce(settled.n, 0) AS n_results,
       coalesce(won, 0) AS n_winners,
       CASE WHEN game_hands.hand_id IS NULL THEN 'orphan'
            WHEN n_actions = 0 THEN 'no_actions'
            WHEN n_results = 0 THEN 'no_results'
            WHEN n_winners >= 2 THEN 'multiple_winners'
            WHEN n_winners = 0 THEN 'no_winner'
            ELSE 'complete' END AS status
FROM game_hands FULL JOIN acted USING (hand_id) FULL JOIN settled USING (hand_id)

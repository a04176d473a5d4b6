WITH totals AS (
    SELECT hand_id, pot_size,
           (SELECT sum(coalesce(amount, 0)) FROM hand_actions a WHERE a.hand_id = h.hand_id)
               ::DECIMAL(28, 2) AS contributed,
           (SELECT sum(coalesce(winnings, 0)) FROM hand_results r WHERE r.hand_id = h.hand_id)
               ::DECIMAL(28, 2) AS paid
    FROM game_hands h
)
SELECT *,
       CASE WHEN pot_size IS NULL THEN 'no_pot'
            WHEN contributed <> pot_size THEN 'pot_mismatch'
            WHEN paid > pot_size THEN 'overpaid'
            WHEN paid <= 0 AND pot_size > 0 THEN 'unpaid' END AS problem
FROM totals
WHERE problem IS NOT NULL

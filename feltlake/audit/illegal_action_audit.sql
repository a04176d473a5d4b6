WITH steps AS (
    SELECT action_id, hand_id, player_id, amount,
           nullif(lower(rtrim(street, ' ')), '') AS street,
           nullif(lower(rtrim(action_type, ' ')), '') AS kind,
           row_number() OVER (
               PARTITION BY hand_id ORDER BY action_order NULLS FIRST, action_id
           ) AS step
    FROM hand_actions
), staged AS (
    SELECT *, list_position(['preflop', 'flop', 'turn', 'river'], street) AS stage FROM steps
)
SELECT action_id, 'after_fold' AS rule, hand_id, player_id
FROM staged a
WHERE EXISTS (
    FROM staged e
    WHERE e.hand_id = a.hand_id AND e.step < a.step AND e.player_id = a.player_id
        AND e.kind = 'fold'
)
UNION ALL
SELECT action_id, 'unknown_street', hand_id, player_id FROM staged WHERE stage IS NULL
UNION ALL
SELECT action_id, 'street_backwards', hand_id, player_id
FROM staged a
WHERE EXISTS (FROM staged e WHERE e.hand_id = a.hand_id AND e.step < a.step AND e.stage > a.stage)
UNION ALL
SELECT action_id, 'bad_amount', hand_id, player_id
FROM staged
WHERE (kind IN ('ante', 'small_blind', 'big_blind', 'call', 'bet', 'raise')
       AND (amount IS NULL OR amount <= 0))
   OR (kind IN ('fold', 'check') AND amount <> 0)

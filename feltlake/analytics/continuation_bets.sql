WITH steps AS (
    SELECT action_id, hand_id, player_id, amount,
           nullif(lower(rtrim(player_name, ' ')), '') AS name_key,
           nullif(lower(rtrim(street, ' ')), '') AS street,
           nullif(lower(rtrim(action_type, ' ')), '') AS kind,
           row_number() OVER (
               PARTITION BY hand_id ORDER BY action_order NULLS FIRST, action_id
           ) AS step
    FROM hand_actions
), aggressors AS (
    SELECT hand_id, name_key FROM steps
    WHERE street = 'preflop' AND kind = 'raise'
    QUALIFY step = max(step) OVER (PARTITION BY hand_id)
), flop AS (
    SELECT * FROM steps WHERE street = 'flop'
), first_moves AS (
    SELECT flop.* FROM flop JOIN aggressors USING (hand_id, name_key)
    QUALIFY step = min(step) OVER (PARTITION BY hand_id)
), chances AS (
    SELECT name_key, kind,
           EXISTS (FROM flop f
                   WHERE f.hand_id = m.hand_id AND f.step > m.step AND f.kind IN ('call', 'raise'))
               AS answered
    FROM first_moves m
    WHERE NOT EXISTS (
        FROM flop f WHERE f.hand_id = m.hand_id AND f.step < m.step AND f.kind IN ('bet', 'raise')
    )
)
SELECT name_key,
       count(*) AS n_chances,
       count(*) FILTER (WHERE kind = 'bet') AS n_bets,
       count(*) FILTER (WHERE kind = 'bet' AND NOT answered) AS n_unanswered,
       n_bets / n_chances AS bet_rate
FROM chances
GROUP BY name_key

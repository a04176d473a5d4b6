WITH steps AS (
    SELECT action_id, hand_id, player_id, amount,
           nullif(lower(rtrim(player_name, ' ')), '') AS name_key,
           nullif(lower(rtrim(street, ' ')), '') AS street,
           nullif(lower(rtrim(action_type, ' ')), '') AS kind,
           row_number() OVER (
               PARTITION BY hand_id ORDER BY action_order NULLS FIRST, action_id
           ) AS step
    FROM hand_actions
), preflop AS (
    SELECT *,
           (SELECT count(*) FROM steps e
            WHERE e.hand_id = a.hand_id AND e.step < a.step
              AND e.street = 'preflop' AND e.kind = 'raise') AS raises_before
    FROM steps a
    WHERE street = 'preflop' AND name_key IS NOT NULL
)
SELECT name_key,
       count(DISTINCT hand_id) AS n_hands,
       count(DISTINCT hand_id) FILTER (WHERE kind IN ('call', 'bet', 'raise')) AS n_voluntary,
       count(DISTINCT hand_id) FILTER (WHERE kind = 'raise') AS n_raised,
       count(DISTINCT hand_id)
           FILTER (WHERE raises_before = 1 AND kind IN ('fold', 'call', 'raise'))
           AS n_three_bet_chances,
       count(DISTINCT hand_id) FILTER (WHERE raises_before = 1 AND kind = 'raise') AS n_three_bets,
       n_voluntary / n_hands AS vpip,
       n_raised / n_hands AS pfr,
       n_three_bets / nullif(n_three_bet_chances, 0) AS three_bet_rate
FROM preflop
GROUP BY name_key

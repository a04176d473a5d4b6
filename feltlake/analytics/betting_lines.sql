WITH steps AS (
    SELECT action_id, hand_id, player_id, amount,
           nullif(lower(rtrim(street, ' ')), '') AS street,
           nullif(lower(rtrim(action_type, ' ')), '') AS kind,
           row_number() OVER (
               PARTITION BY hand_id ORDER BY action_order NULLS FIRST, action_id
           ) AS step
    FROM hand_actions
), streets AS (
    SELECT hand_id, player_id,
           list_position(['preflop', 'flop', 'turn', 'river'], street) AS stage,
           street || ':' || string_agg(kind, '-' ORDER BY step) AS moves
    FROM steps
    WHERE stage IS NOT NULL AND kind IN ('fold', 'check', 'call', 'bet', 'raise')
    GROUP BY hand_id, player_id, street
), walks AS (
    SELECT hand_id, player_id, string_agg(moves, ' ' ORDER BY stage) AS line
    FROM streets GROUP BY ALL
), winners AS (
    SELECT DISTINCT hand_id, player_id FROM hand_results WHERE is_winner
)
SELECT line, count(*) AS n_times, count(winners.hand_id) AS n_won, n_won / n_times AS win_rate
FROM walks LEFT JOIN winners USING (hand_id, player_id)
GROUP BY line

WITH keyed AS (
    SELECT nullif(lower(rtrim(player_name, ' ')), '') AS name_key,
           nullif(lower(rtrim(street, ' ')), '') AS street,
           nullif(lower(rtrim(action_type, ' ')), '') AS kind
    FROM hand_actions
)
SELECT name_key, street,
       count(*) FILTER (WHERE kind = 'fold') AS n_folds,
       count(*) FILTER (WHERE kind = 'check') AS n_checks,
       count(*) FILTER (WHERE kind = 'call') AS n_calls,
       count(*) FILTER (WHERE kind IN ('bet', 'raise')) AS n_aggressive,
       n_aggressive / nullif(n_calls, 0) AS aggression
FROM keyed
WHERE name_key IS NOT NULL
  AND street IN ('preflop', 'flop', 'turn', 'river')
  AND kind IN ('fold', 'check', 'call', 'bet', 'raise')
GROUP BY name_key, street

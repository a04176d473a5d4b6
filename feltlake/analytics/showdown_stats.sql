WITH seats AS (
    SELECT player_id, session_id, nullif(lower(rtrim(player_name, ' ')), '') AS name_key
    FROM session_players
    WHERE name_key IS NOT NULL
), showed AS (
    SELECT DISTINCT hand_id, name_key
    FROM hand_results JOIN seats USING (player_id)
    WHERE nullif(lower(rtrim(hand_rank, ' ')), '') IS NOT NULL
), won AS (
    SELECT DISTINCT hand_id, name_key FROM hand_results JOIN seats USING (player_id) WHERE is_winner
), saw_flop AS (
    SELECT hand_id, name_key
    FROM hand_actions JOIN seats USING (player_id)
    WHERE nullif(lower(rtrim(street, ' ')), '') IN ('flop', 'turn', 'river')
    UNION
    SELECT * FROM showed
)
SELECT name_key,
       count(*) AS n_flops,
       count(showed.hand_id) AS n_showdowns,
       count(showed.hand_id) FILTER (WHERE won.hand_id IS NOT NULL) AS n_showdowns_won,
       n_showdowns / n_flops AS showdown_rate,
       n_showdowns_won / nullif(n_showdowns, 0) AS win_rate
FROM saw_flop
LEFT JOIN showed USING (hand_id, name_key)
LEFT JOIN won USING (hand_id, name_key)
GROUP BY name_key

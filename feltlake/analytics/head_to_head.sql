WITH seats AS (
    SELECT player_id, session_id, nullif(lower(rtrim(player_name, ' ')), '') AS name_key
    FROM session_players
    WHERE name_key IS NOT NULL
), winners AS (
    SELECT DISTINCT hand_id, name_key FROM hand_results JOIN seats USING (player_id) WHERE is_winner
), contestants AS (
    SELECT DISTINCT hand_id, name_key, winners.hand_id IS NOT NULL AS won
    FROM hand_actions JOIN seats USING (player_id) LEFT JOIN winners USING (hand_id, name_key)
)
SELECT a.name_key AS name_a, b.name_key AS name_b,
       count(*) AS n_hands,
       count(*) FILTER (WHERE a.won AND NOT b.won) AS n_a_won,
       count(*) FILTER (WHERE b.won AND NOT a.won) AS n_b_won,
       count(*) FILTER (WHERE a.won AND b.won) AS n_both_won
FROM contestants a JOIN contestants b ON a.hand_id = b.hand_id AND a.name_key < b.name_key
GROUP BY ALL

WITH seats AS (
    SELECT player_id, session_id, nullif(lower(rtrim(player_name, ' ')), '') AS name_key
    FROM session_players
    WHERE name_key IS NOT NULL
), pots AS (
    SELECT nullif(lower(rtrim(currency, ' ')), '') AS currency_key,
           date_trunc('month', start_time)::DATE AS start_month,
           row_number() OVER (
               PARTITION BY currency_key, start_month ORDER BY pot_size DESC, hand_id
           )::INT AS position,
           hand_id, pot_size
    FROM game_hands JOIN game_sessions USING (session_id)
    WHERE lake = 'Tables' AND pot_size IS NOT NULL AND start_time IS NOT NULL
      AND currency_key IS NOT NULL
), won AS (
    SELECT hand_id, list(DISTINCT name_key ORDER BY name_key) AS names
    FROM hand_results JOIN seats USING (player_id)
    WHERE is_winner
    GROUP BY hand_id
)
SELECT pots.*, coalesce(names, []) AS winners
FROM pots LEFT JOIN won USING (hand_id)
WHERE position <= 10

WITH nets AS (
    SELECT hand_id, nullif(lower(rtrim(player_name, ' ')), '') AS name_key,
           coalesce(sum(amount), 0) AS put_in,
           coalesce(sum(winnings), 0) AS taken
    FROM (
        SELECT hand_id, player_id, amount FROM hand_actions
        UNION ALL BY NAME SELECT hand_id, player_id, winnings FROM hand_results
    )
    JOIN session_players USING (player_id)
    WHERE name_key IS NOT NULL
    GROUP BY ALL
), profits AS (
    SELECT nullif(lower(rtrim(currency, ' ')), '') AS currency_key, name_key,
           count(DISTINCT session_id) AS n_sessions,
           count(DISTINCT hand_id) AS n_hands,
           sum(put_in)::DECIMAL(28, 2) AS wagered,
           sum(taken)::DECIMAL(28, 2) AS won,
           sum(taken - put_in)::DECIMAL(28, 2) AS net
    FROM nets JOIN game_hands USING (hand_id) JOIN game_sessions USING (session_id)
    WHERE lake = 'Tables' AND currency_key IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY currency_key ORDER BY net DESC) AS profit_rank
FROM profits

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
), balances AS (
    SELECT name_key, nullif(lower(rtrim(currency, ' ')), '') AS currency_key, hand_id,
           row_number() OVER career AS hand_seq,
           sum(taken - put_in) OVER career AS balance
    FROM nets JOIN game_hands USING (hand_id) JOIN game_sessions USING (session_id)
    WHERE lake = 'Tables' AND currency_key IS NOT NULL AND start_time IS NOT NULL
    WINDOW career AS (
        PARTITION BY name_key, currency_key
        ORDER BY start_time, session_id, hand_number NULLS LAST, hand_id
    )
), falls AS (
    SELECT *,
           greatest(max(balance) OVER (PARTITION BY name_key, currency_key ORDER BY hand_seq), 0)
               - balance AS fall
    FROM balances
)
SELECT name_key, currency_key,
       count(*) AS n_hands,
       last(balance ORDER BY hand_seq)::DECIMAL(28, 2) AS final_balance,
       greatest(max(balance), 0)::DECIMAL(28, 2) AS peak_balance,
       max(fall)::DECIMAL(28, 2) AS max_drawdown,
       first(hand_id ORDER BY fall DESC, hand_seq) FILTER (WHERE fall > 0) AS trough_hand_id
FROM falls
GROUP BY ALL

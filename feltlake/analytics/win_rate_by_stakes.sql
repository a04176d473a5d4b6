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
), tables_played AS (
    SELECT session_id, try_cast(split_part(stakes, '/', 2) AS DECIMAL(18, 2)) AS big_blind
    FROM game_sessions
    WHERE lake = 'Tables'
      AND regexp_full_match(stakes, '[0-9]{1,16}(\.[0-9]{1,2})?/[0-9]{1,16}(\.[0-9]{1,2})?')
)
SELECT name_key, big_blind,
       count(*) AS n_hands,
       100 * sum(taken - put_in)::DOUBLE / big_blind::DOUBLE / count(*) AS bb_per_100,
       10 * stddev_samp((taken - put_in)::DOUBLE / big_blind::DOUBLE) AS stddev_per_100
FROM nets JOIN game_hands USING (hand_id) JOIN tables_played USING (session_id)
WHERE big_blind > 0
GROUP BY name_key, big_blind

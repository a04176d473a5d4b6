WITH steps AS (
    SELECT action_id, hand_id, player_id, amount,
           nullif(lower(rtrim(street, ' ')), '') AS street,
           nullif(lower(rtrim(action_type, ' ')), '') AS kind,
           row_number() OVER (
               PARTITION BY hand_id ORDER BY action_order NULLS FIRST, action_id
           ) AS step
    FROM hand_actions
), blinds AS (
    SELECT hand_id, max(amount) AS big_blind FROM steps WHERE kind = 'big_blind' GROUP BY hand_id
), positions AS (
    SELECT hand_id, player_id,
           count(*) OVER (PARTITION BY hand_id)::INT AS n_players,
           row_number() OVER (PARTITION BY hand_id ORDER BY min(step))::INT AS position
    FROM steps
    WHERE kind IS DISTINCT FROM 'ante'
    GROUP BY hand_id, player_id
), nets AS (
    SELECT hand_id, player_id, coalesce(sum(change), 0) AS net
    FROM (
        SELECT hand_id, player_id, -amount AS change FROM hand_actions
        UNION ALL SELECT hand_id, player_id, winnings FROM hand_results
    )
    GROUP BY ALL
)
SELECT n_players, position,
       count(*) AS n_hands,
       count(*) FILTER (WHERE net > 0) AS n_ahead,
       avg(net::DOUBLE / big_blind::DOUBLE) AS mean_net_bb
FROM positions JOIN blinds USING (hand_id) JOIN nets USING (hand_id, player_id)
WHERE big_blind > 0
GROUP BY ALL

WITH played AS (
    SELECT nullif(lower(rtrim(player_name, ' ')), '') AS name_key, hand_id,
           count(*) FILTER (
               WHERE nullif(lower(rtrim(street, ' ')), '') = 'preflop'
                 AND nullif(lower(rtrim(action_type, ' ')), '') IN ('call', 'bet', 'raise')
           ) > 0 AS entered
    FROM hand_actions
    GROUP BY ALL
)
SELECT name_key, hand_id,
       row_number() OVER career AS hand_seq,
       entered,
       avg(entered::INT) OVER (career ROWS 99 PRECEDING) AS recent_rate,
       avg(entered::INT) OVER career AS lifetime_rate
FROM played JOIN game_hands USING (hand_id) JOIN game_sessions USING (session_id)
WHERE name_key IS NOT NULL AND start_time IS NOT NULL
WINDOW career AS (
    PARTITION BY name_key ORDER BY start_time, session_id, hand_number NULLS LAST, hand_id
)

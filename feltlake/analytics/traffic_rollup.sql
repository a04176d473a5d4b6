WITH cells AS (
    SELECT session_id, lake, nullif(lower(rtrim(game_format, ' ')), '') AS game_key,
           date_trunc('month', start_time)::DATE AS start_month
    FROM game_sessions
), facts AS (
    SELECT session_id, 'session' AS what, NULL AS name_key FROM game_sessions
    UNION ALL SELECT session_id, 'hand', NULL FROM game_hands
    UNION ALL SELECT session_id, 'seat', nullif(lower(rtrim(player_name, ' ')), '')
    FROM session_players
)
SELECT (3 - grouping(lake) - grouping(game_key) - grouping(start_month))::INT AS depth,
       lake, game_key, start_month,
       count(*) FILTER (WHERE what = 'session') AS n_sessions,
       count(*) FILTER (WHERE what = 'hand') AS n_hands,
       count(*) FILTER (WHERE what = 'seat') AS n_seats,
       count(DISTINCT name_key) AS n_players
FROM facts JOIN cells USING (session_id)
GROUP BY ROLLUP (lake, game_key, start_month)
HAVING count(*) > 0

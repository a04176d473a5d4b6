WITH seats AS (
    SELECT player_id, session_id, nullif(lower(rtrim(player_name, ' ')), '') AS name_key
    FROM session_players
    WHERE name_key IS NOT NULL
), visits AS (
    SELECT DISTINCT name_key, session_id, start_time, end_time
    FROM seats JOIN game_sessions USING (session_id)
    WHERE start_time < end_time
), compared AS (
    SELECT *,
           max(end_time) OVER (
               PARTITION BY name_key ORDER BY start_time, session_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS busy_until,
           (SELECT count(*) FROM visits other
            WHERE other.name_key = v.name_key
              AND other.start_time <= v.start_time AND v.start_time < other.end_time) AS n_open
    FROM visits v
), numbered AS (
    SELECT *,
           count(*) FILTER (WHERE start_time > busy_until + INTERVAL 30 MINUTES)
               OVER (PARTITION BY name_key ORDER BY start_time, session_id) AS sitting
    FROM compared
)
SELECT name_key, min(start_time) AS sitting_start, max(end_time) AS sitting_end,
       count(*) AS n_sessions, max(n_open) AS peak_tables
FROM numbered
GROUP BY name_key, sitting

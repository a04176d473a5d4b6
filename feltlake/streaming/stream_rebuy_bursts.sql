WITH rebuys AS (
    SELECT DISTINCT rebuy_id, player_id, rebuy_time,
           nullif(lower(rtrim(player_name, ' ')), '') AS name_key
    FROM cash_rebuys JOIN session_players USING (player_id)
    WHERE rebuy_time IS NOT NULL AND name_key IS NOT NULL
), gaps AS (
    SELECT *, lag(rebuy_time) OVER (PARTITION BY name_key ORDER BY rebuy_time, rebuy_id) AS previous
    FROM rebuys
), numbered AS (
    SELECT *,
           count(*) FILTER (WHERE rebuy_time > previous + INTERVAL 10 MINUTES)
               OVER (PARTITION BY name_key ORDER BY rebuy_time, rebuy_id) AS burst
    FROM gaps
)
SELECT name_key, min(rebuy_time) AS first_time, max(rebuy_time) AS last_time,
       count(*) AS n_rebuys, count(DISTINCT player_id) AS n_seats
FROM numbered
GROUP BY name_key, burst

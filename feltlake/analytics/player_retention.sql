WITH seats AS (
    SELECT player_id, session_id, nullif(lower(rtrim(player_name, ' ')), '') AS name_key
    FROM session_players
    WHERE name_key IS NOT NULL
), active AS (
    SELECT *, min(month) OVER (PARTITION BY name_key) AS cohort_month
    FROM (
        SELECT DISTINCT name_key, date_trunc('month', start_time)::DATE AS month
        FROM seats JOIN game_sessions USING (session_id)
        WHERE start_time IS NOT NULL
    )
), cohorts AS (
    SELECT cohort_month, count(DISTINCT name_key) AS cohort_size FROM active GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(*) AS n_active, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size

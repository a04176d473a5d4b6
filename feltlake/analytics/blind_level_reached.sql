WITH headers AS (
    SELECT * FROM session_terms
    WHERE nullif(lower(rtrim(kind, ' ')), '') = 'tournament' AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY terms_id) = 1
), listed AS (
    SELECT session_id, generate_subscripts(blind_levels, 1) AS place, unnest(blind_levels) AS level
    FROM headers
), usable AS (
    SELECT session_id, level.* FROM listed
    WHERE level.level_number IS NOT NULL AND level.duration_min > 0
    QUALIFY row_number() OVER (PARTITION BY session_id, level.level_number ORDER BY place) = 1
), schedule AS (
    SELECT *, sum(duration_min) OVER (PARTITION BY session_id ORDER BY level_number)::BIGINT AS ends
    FROM usable
)
SELECT session_id, level_number, big_blind, ante,
       start_time + to_minutes(ends - duration_min) AS level_start,
       start_time + to_minutes(ends) <= end_time AS past_schedule
FROM schedule JOIN game_sessions USING (session_id)
WHERE level_start <= end_time
QUALIFY level_number = max(level_number) OVER (PARTITION BY session_id)

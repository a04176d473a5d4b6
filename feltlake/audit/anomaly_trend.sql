WITH latest AS (
    SELECT * FROM validation_log
    QUALIFY row_number() OVER (
        PARTITION BY check_name, run_id ORDER BY log_time DESC, log_id DESC
    ) = 1
), runs AS (
    SELECT *,
           anomaly_count - lag(anomaly_count) OVER in_order AS change,
           count(*) FILTER (WHERE anomaly_count <= 0) OVER in_order AS clean_so_far
    FROM latest
    WINDOW in_order AS (PARTITION BY check_name ORDER BY log_time, log_id)
)
SELECT check_name, run_id, log_time, anomaly_count, change,
       count(*) FILTER (WHERE anomaly_count > 0)
           OVER (PARTITION BY check_name, clean_so_far ORDER BY log_time, log_id) AS failing_streak,
       failing_streak = 1 AND change IS NOT NULL AS newly_failing
FROM runs

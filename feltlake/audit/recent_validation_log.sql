SELECT row_number() OVER (ORDER BY log_time DESC, run_id, check_name, log_id)::INT AS position, *
FROM validation_log
QUALIFY position <= 10

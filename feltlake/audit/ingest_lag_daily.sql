WITH uploads AS (
    SELECT lake, file_size, processed,
           make_timestamp(epoch_us(upload_time))::DATE AS upload_date,
           epoch_us(upload_time) - epoch_us(original_last_write_time) AS micros,
           micros // 1000000 - (micros % 1000000 < 0)::INT AS delay
    FROM lake_documents
)
SELECT lake, upload_date,
       count(*) AS n_documents,
       sum(file_size)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE NOT processed) AS n_pending,
       sum(n_pending) OVER (PARTITION BY lake ORDER BY upload_date)::BIGINT AS pending_to_date,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_lag_seconds,
       max(delay) AS max_lag_seconds,
       count(*) FILTER (WHERE delay > 86400) AS n_late
FROM uploads
GROUP BY lake, upload_date

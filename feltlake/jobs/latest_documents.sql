WITH files AS (
    SELECT rel_path, split_part(rel_path, '/', 1) AS lake, octet_length(content) AS file_size,
           last_write_time
    FROM history_files
    WHERE octet_length(content) > 0 AND contains(rel_path, '/') AND lower(rel_path) LIKE '%.xml'
)
SELECT lake,
       row_number() OVER (
           PARTITION BY lake ORDER BY last_write_time DESC, rel_path
       )::INT AS position,
       rel_path, last_write_time, file_size
FROM files
QUALIFY position <= 10

WITH files AS (
    SELECT rel_path, split_part(rel_path, '/', 1) AS lake, octet_length(content) AS file_size,
           last_write_time
    FROM history_files
    WHERE octet_length(content) > 0 AND contains(rel_path, '/') AND lower(rel_path) LIKE '%.xml'
)
SELECT lake,
       count(*) AS n_files,
       count(*) FILTER (WHERE len(string_split(rel_path, '/')) > 2) AS n_nested,
       sum(file_size)::BIGINT AS total_bytes,
       max(last_write_time) AS last_write_time
FROM files
GROUP BY lake

SELECT lake || '/' || file_name AS rel_path,
       doc_id,
       count(*) OVER versions AS n_versions,
       strlen(xml_content) AS file_size,
       sha256(xml_content) AS sha256_hash
FROM lake_documents
WHERE lake NOT IN ('', '.', '..') AND file_name NOT IN ('', '.', '..')
  AND NOT contains(lake || file_name, '/') AND NOT contains(lake || file_name, '\')
WINDOW versions AS (PARTITION BY lake, lower(file_name))
QUALIFY row_number() OVER (
    versions ORDER BY original_last_write_time DESC NULLS LAST, doc_id DESC
) = 1

WITH queued AS (
    SELECT *, row_number() OVER (PARTITION BY lake ORDER BY doc_id) AS place
    FROM lake_documents
    WHERE NOT processed
)
SELECT lake,
       ((place - 1) // 500 + 1)::INT AS batch_number,
       count(*) AS n_documents,
       min(doc_id) AS first_doc_id,
       max(doc_id) AS last_doc_id,
       sum(file_size)::BIGINT AS total_bytes,
       min(upload_time) AS oldest_upload
FROM queued
GROUP BY ALL

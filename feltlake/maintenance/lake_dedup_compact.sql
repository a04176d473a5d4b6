SELECT doc_id, lake,
       date_trunc('month', make_timestamp(epoch_us(upload_time)))::DATE AS upload_month,
       count(*) OVER copies AS n_copies,
       bool_or(processed) OVER copies AS processed,
       (sum(file_size) OVER copies - file_size)::BIGINT AS bytes_saved
FROM lake_documents
WINDOW copies AS (PARTITION BY lake, xml_content)
QUALIFY doc_id = min(doc_id) OVER copies

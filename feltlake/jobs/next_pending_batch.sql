SELECT doc_id, lake
FROM lake_documents
WHERE NOT processed
QUALIFY row_number() OVER (PARTITION BY lake ORDER BY doc_id) <= 500

SELECT 'StagingPending' AS metric, count(*) AS value
FROM lake_documents
WHERE NOT processed

SELECT lake, sha256_hash, count(*) AS copies
FROM lake_documents
GROUP BY lake, sha256_hash
HAVING count(*) >= 2

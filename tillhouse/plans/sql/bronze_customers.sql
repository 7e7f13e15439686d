-- uses: customer_documents
SELECT * EXCLUDE (id), 'MongoDB_Atlas.customers' AS source_system
FROM customer_documents
WHERE snapshot_at = (SELECT max(snapshot_at) FROM customer_docs)

-- uses: product_documents
SELECT * EXCLUDE (id), 'MongoDB_Atlas.products' AS source_system
FROM product_documents
WHERE snapshot_at = (SELECT max(snapshot_at) FROM product_docs)

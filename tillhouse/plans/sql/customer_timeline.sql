-- Every customer at every export, present or not.
-- uses: customer_documents
SELECT c.customer_id, t.snapshot_at, d.doc_id IS NOT NULL AS present, d.* EXCLUDE (customer_id, snapshot_at, doc_id, id)
FROM (SELECT DISTINCT customer_id FROM customer_documents WHERE customer_id IS NOT NULL) c
JOIN (SELECT DISTINCT snapshot_at FROM customer_docs) t ON true
LEFT JOIN customer_documents d ON d.customer_id = c.customer_id AND d.snapshot_at = t.snapshot_at
QUALIFY row_number() OVER (PARTITION BY c.customer_id, t.snapshot_at ORDER BY d.doc_id DESC) = 1

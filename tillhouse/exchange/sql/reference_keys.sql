-- uses: customer_documents, product_documents
SELECT 'store' AS key_kind, trim(store_id, ' ') AS key_value, NULL::DOUBLE AS unit_price
FROM pos_stores WHERE store_id IS NOT NULL
UNION
SELECT 'date', trim(calendar_date, ' '), NULL FROM pos_calendar WHERE calendar_date IS NOT NULL
UNION
SELECT 'customer', trim(coalesce(nullif(customer_id, ''), nullif(id, ''), doc_id), ' '), NULL
FROM customer_documents WHERE snapshot_at = (SELECT max(snapshot_at) FROM customer_docs)
UNION
SELECT 'product', trim(coalesce(nullif(product_id, ''), nullif(id, ''), doc_id), ' '),
       coalesce(nullif(product_retail_price, 0), 2.5)
FROM product_documents WHERE snapshot_at = (SELECT max(snapshot_at) FROM product_docs)

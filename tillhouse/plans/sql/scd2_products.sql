-- uses: product_documents
WITH states AS (
    SELECT p.product_id, product_name, product_brand, product_retail_price, product_cost, t.snapshot_at,
           d.doc_id IS NOT NULL AS present,
           json_array(d.doc_id IS NOT NULL, product_retail_price, product_cost, product_brand)::VARCHAR AS state
    FROM (SELECT DISTINCT product_id FROM product_documents WHERE product_id IS NOT NULL) p
    JOIN (SELECT DISTINCT snapshot_at FROM product_docs) t ON true
    LEFT JOIN product_documents d ON d.product_id = p.product_id AND d.snapshot_at = t.snapshot_at
    QUALIFY row_number() OVER (PARTITION BY p.product_id, t.snapshot_at ORDER BY d.doc_id DESC) = 1
), ended AS (
    SELECT *, (SELECT min(b.snapshot_at) FROM states b
               WHERE b.product_id = a.product_id AND b.snapshot_at > a.snapshot_at AND b.state <> a.state) AS end_at
    FROM states a
    WHERE present
)
SELECT * EXCLUDE (snapshot_at, present, state, end_at),
       min(snapshot_at) OVER (PARTITION BY product_id, end_at) AS start_at, end_at
FROM ended
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY product_id, end_at)

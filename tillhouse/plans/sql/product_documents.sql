-- Every document of every product export, typed.
SELECT doc_id,
       j ->> 'product_id' AS product_id,
       j ->> 'product_name' AS product_name,
       j ->> 'product_brand' AS product_brand,
       CASE WHEN json_type(j, 'product_retail_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(j ->> 'product_retail_price' AS DOUBLE) END AS product_retail_price,
       CASE WHEN json_type(j, 'product_cost') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(j ->> 'product_cost' AS DOUBLE) END AS product_cost,
       j ->> 'id' AS id,
       snapshot_at
FROM (SELECT *, try_cast(doc_json AS JSON) AS j FROM product_docs)

-- uses: silver_products, typed_till_lines, bronze_orders_parsed
WITH entries AS (
    SELECT product_id, count(*) AS matches, sum(product_retail_price) AS prices FROM silver_products GROUP BY 1
), fates AS (
    SELECT 'POS_STORE' AS order_channel, ingested_at, quantity, quantity * prices AS amount,
           if(quantity > 0 AND product_id IS NOT NULL, coalesce(matches, 1), 0) AS copies
    FROM typed_till_lines LEFT JOIN entries USING (product_id)
    UNION ALL
    SELECT 'STREAM', ingested_at, quantity, quantity * unit_price * matches,
           if(quantity > 0 AND customer_id IS NOT NULL, coalesce(matches, 0), 0)
    FROM bronze_orders_parsed LEFT JOIN entries USING (product_id)
)
SELECT order_channel, date_trunc('month', ingested_at)::DATE AS ingest_month, count(*) AS raw_rows,
       count(*) FILTER (copies = 0) AS dropped_rows, sum(greatest(copies - 1, 0))::BIGINT AS extra_rows,
       sum(copies)::BIGINT AS silver_rows, coalesce(sum(copies * quantity), 0)::BIGINT AS units,
       coalesce(sum(amount) FILTER (copies > 0), 0) AS revenue
FROM fates
GROUP BY 1, 2

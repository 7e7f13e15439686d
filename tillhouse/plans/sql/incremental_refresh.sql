-- uses: product_documents, typed_till_lines, dated_order_lines
WITH updates AS (
    SELECT snapshot_at, coalesce(lag(snapshot_at) OVER w, '-infinity') AS after,
           if(lead(snapshot_at) OVER w IS NULL, 'infinity', snapshot_at) AS up_to
    FROM (SELECT DISTINCT snapshot_at FROM product_docs)
    WINDOW w AS (ORDER BY snapshot_at)
), catalogs AS (
    FROM product_documents WHERE product_retail_price > 0
), sold AS (
    SELECT store_id, product_id, customer_id, order_date, quantity, product_retail_price AS unit_price,
           quantity * coalesce(product_retail_price, 0) AS amount,
           customer_id IS NOT NULL AND order_date IS NOT NULL AS has_id
    FROM typed_till_lines
    LEFT JOIN updates ON ingested_at > after AND ingested_at <= up_to
    LEFT JOIN catalogs USING (snapshot_at, product_id)
    WHERE quantity > 0 AND product_id IS NOT NULL
    UNION ALL
    SELECT store_id, product_id, customer_id, order_date, quantity, unit_price, quantity * unit_price,
           order_id IS NOT NULL
    FROM dated_order_lines
    JOIN updates ON ingested_at > after AND ingested_at <= up_to
    JOIN catalogs USING (snapshot_at, product_id)
    WHERE quantity > 0 AND customer_id IS NOT NULL
)
SELECT store_id, product_id, customer_id, order_date::DATE AS order_date, sum(amount) AS daily_revenue,
       sum(quantity)::BIGINT AS total_units_sold, count(*) FILTER (has_id) AS order_count,
       avg(unit_price) AS avg_unit_price
FROM sold
GROUP BY 1, 2, 3, 4

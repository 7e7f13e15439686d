-- Sets are grown one product at a time, together with the baskets that hold them.
-- uses: fact_sales
WITH RECURSIVE items AS (
    SELECT dense_rank() OVER (ORDER BY store_id, customer_id, order_date) AS basket, product_id
    FROM fact_sales
    WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
), grown (products, basket) AS (
    SELECT [product_id], basket FROM items
    UNION ALL
    SELECT list_append(products, product_id), basket
    FROM grown JOIN items USING (basket)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= greatest(20, (SELECT max(basket) FROM items) / 1000)
)
SELECT products, len(products)::INT AS set_size, count(*) AS basket_count,
       count(*) / (SELECT max(basket) FROM items) AS support
FROM grown
WHERE len(products) > 1
GROUP BY 1

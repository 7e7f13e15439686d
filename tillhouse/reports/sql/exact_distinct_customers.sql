-- What approx_distinct_customers estimates.
-- uses: fact_sales
SELECT store_id, sales_month, count(*) AS fact_rows, count(DISTINCT customer_id) AS approx_customers
FROM (SELECT *, date_trunc('month', order_date)::DATE AS sales_month FROM fact_sales)
WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY GROUPING SETS ((store_id, sales_month), (store_id))

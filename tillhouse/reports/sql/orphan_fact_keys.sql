-- uses: fact_sales, dim_stores, dim_products, dim_customers
SELECT dimension, missing_key, count(*) AS fact_rows, coalesce(sum(daily_revenue), 0) AS revenue
FROM (
    SELECT 'store' AS dimension, store_id AS missing_key, daily_revenue
    FROM fact_sales ANTI JOIN dim_stores USING (store_id)
    UNION ALL SELECT 'product', product_id, daily_revenue FROM fact_sales ANTI JOIN dim_products USING (product_id)
    UNION ALL SELECT 'customer', customer_id, daily_revenue FROM fact_sales ANTI JOIN dim_customers USING (customer_id)
)
GROUP BY 1, 2

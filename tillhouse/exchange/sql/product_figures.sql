-- uses: dim_products, fact_sales
SELECT product_id, product_retail_price, product_cost, coalesce(sum(daily_revenue), 0) AS revenue
FROM dim_products LEFT JOIN fact_sales USING (product_id)
GROUP BY 1, 2, 3

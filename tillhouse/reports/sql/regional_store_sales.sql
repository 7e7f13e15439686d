-- uses: fact_sales, dim_stores
SELECT coalesce(sales_region, store_state) AS store_region, store_name, store_city, store_state,
       round(sum(daily_revenue), 2) AS regional_revenue, sum(order_count)::BIGINT AS total_transactions
FROM fact_sales JOIN dim_stores USING (store_id) LEFT JOIN pos_regions USING (region_id)
GROUP BY 1, 2, 3, 4

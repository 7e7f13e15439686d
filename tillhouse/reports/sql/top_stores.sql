-- uses: fact_sales, dim_stores
SELECT store_name, store_city, round(sum(daily_revenue), 2) AS store_revenue,
       (rank() OVER (ORDER BY round(sum(daily_revenue), 2) DESC NULLS LAST))::INT AS regional_rank
FROM fact_sales JOIN dim_stores USING (store_id)
GROUP BY 1, 2
ORDER BY regional_rank, store_name NULLS FIRST, store_city NULLS FIRST
LIMIT 10

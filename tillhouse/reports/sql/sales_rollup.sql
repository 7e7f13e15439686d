-- uses: fact_sales, dim_stores
SELECT ['store', 'city', 'state', 'chain'][1 + bit_count(grouping(store_state, store_city, store_id))] AS rollup_level,
       store_state, store_city, store_id, coalesce(sum(daily_revenue), 0) AS revenue,
       sum(total_units_sold)::BIGINT AS units, count(DISTINCT customer_id) AS customers
FROM fact_sales JOIN dim_stores USING (store_id)
GROUP BY ROLLUP (store_state, store_city, store_id)
HAVING count(*) > 0

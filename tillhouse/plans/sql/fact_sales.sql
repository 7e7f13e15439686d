-- uses: silver_transactions, silver_orders
SELECT store_id, product_id, customer_id, order_date::DATE AS order_date, sum(total_amount) AS daily_revenue,
       sum(quantity)::BIGINT AS total_units_sold, count(order_id) AS order_count, avg(unit_price) AS avg_unit_price
FROM (FROM silver_transactions UNION ALL BY NAME FROM silver_orders)
GROUP BY 1, 2, 3, 4

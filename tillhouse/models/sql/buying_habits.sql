-- uses: fact_sales
SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
       count(DISTINCT order_date) AS purchase_days, coalesce(sum(daily_revenue), 0) AS revenue
FROM fact_sales
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1

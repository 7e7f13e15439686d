-- uses: silver_transactions, silver_orders
SELECT order_channel, (ingested_at::DATE - order_date::DATE)::INT AS delay_days, count(*) AS line_count,
       coalesce(sum(total_amount), 0) AS revenue,
       100 * sum(count(*)) OVER (PARTITION BY order_channel ORDER BY delay_days)
           / sum(count(*)) OVER (PARTITION BY order_channel) AS arrived_pct
FROM (FROM silver_transactions UNION ALL BY NAME SELECT *, 'STREAM' AS order_channel FROM silver_orders)
WHERE order_date IS NOT NULL
GROUP BY 1, 2

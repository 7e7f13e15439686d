-- uses: silver_orders
SELECT date_trunc('minute', order_date) AS streaming_minute, count(DISTINCT order_id) AS orders_per_minute,
       sum(quantity)::BIGINT AS units_per_minute
FROM silver_orders
WHERE order_date >= (SELECT max(ingested_at) FROM order_messages) - INTERVAL 24 HOURS
GROUP BY 1

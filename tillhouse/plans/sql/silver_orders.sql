-- uses: dated_order_lines, silver_products
SELECT order_id, customer_id, store_id, product_id, quantity, unit_price, quantity * unit_price AS total_amount,
       order_date, stock_date, event_timestamp, product_name, product_brand, product_retail_price, ingested_at
FROM dated_order_lines JOIN silver_products USING (product_id)
WHERE quantity > 0 AND customer_id IS NOT NULL

-- uses: typed_till_lines, silver_products
SELECT 'TXN-' || customer_id || '-' || product_id || '-' || strftime(order_date, '%Y%m%d') AS order_id,
       customer_id, store_id, product_id, order_date, stock_date, quantity, product_retail_price AS unit_price,
       quantity * coalesce(product_retail_price, 0) AS total_amount, 'POS_STORE' AS order_channel,
       product_name, product_brand, ingested_at
FROM typed_till_lines LEFT JOIN silver_products USING (product_id)
WHERE quantity > 0 AND product_id IS NOT NULL

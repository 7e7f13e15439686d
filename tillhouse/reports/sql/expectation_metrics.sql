-- uses: silver_products, bronze_orders_parsed, bronze_inventory_parsed, typed_till_lines
WITH matched_orders AS (FROM bronze_orders_parsed JOIN silver_products USING (product_id)),
priced_lines AS (FROM typed_till_lines LEFT JOIN silver_products USING (product_id)),
verdicts (table_name, rule_name, passed) AS (
    SELECT 'silver_stores', 'valid_store_id', store_id IS NOT NULL
    FROM pos_stores LEFT JOIN pos_regions USING (region_id)
    UNION ALL SELECT 'silver_products', 'valid_product_id', product_id IS NOT NULL FROM bronze_products
    UNION ALL SELECT 'silver_products', 'valid_price', (product_retail_price > 0) IS TRUE FROM bronze_products
    UNION ALL SELECT 'silver_orders', 'valid_quantity', (quantity > 0) IS TRUE FROM matched_orders
    UNION ALL SELECT 'silver_orders', 'valid_customer_id', customer_id IS NOT NULL FROM matched_orders
    UNION ALL SELECT 'silver_inventory', 'valid_stock_count', (stock_level >= 0) IS TRUE FROM bronze_inventory_parsed
    UNION ALL SELECT 'silver_transactions', 'valid_quantity', (quantity > 0) IS TRUE FROM priced_lines
    UNION ALL SELECT 'silver_transactions', 'valid_product_id', product_id IS NOT NULL FROM priced_lines
), rules (table_name, rule_name) AS (
    VALUES ('silver_stores', 'valid_store_id'), ('silver_inventory', 'valid_stock_count'),
           ('silver_products', 'valid_product_id'), ('silver_products', 'valid_price'),
           ('silver_orders', 'valid_quantity'), ('silver_orders', 'valid_customer_id'),
           ('silver_transactions', 'valid_quantity'), ('silver_transactions', 'valid_product_id')
)
SELECT table_name, rule_name, count(*) FILTER (passed) AS passed_records,
       count(*) FILTER (NOT passed) AS failed_records,
       100 * count(*) FILTER (NOT passed) / nullif(count(passed), 0) AS drop_rate_pct
FROM rules LEFT JOIN verdicts USING (table_name, rule_name)
GROUP BY 1, 2

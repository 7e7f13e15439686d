-- uses: bronze_customers, silver_stores, fact_sales, fact_inventory, dim_customers, dim_products, dim_stores
-- uses: telemetry_capture
SELECT 'bronze' AS layer, 'bronze_transactions' AS table_name, count(*) AS row_count FROM pos_transactions
UNION ALL SELECT 'bronze', 'bronze_stores', count(*) FROM pos_stores
UNION ALL SELECT 'bronze', 'bronze_regions', count(*) FROM pos_regions
UNION ALL SELECT 'bronze', 'bronze_calendar', count(*) FROM pos_calendar
UNION ALL SELECT 'bronze', 'bronze_returns', count(*) FROM pos_returns
UNION ALL SELECT 'bronze', 'bronze_orders', count(*) FROM order_messages
UNION ALL SELECT 'bronze', 'bronze_inventory', count(*) FROM inventory_messages
UNION ALL SELECT 'bronze', 'bronze_customers', count(*) FROM bronze_customers
UNION ALL SELECT 'bronze', 'bronze_products', count(*) FROM bronze_products
UNION ALL SELECT 'silver', 'silver_stores', count(*) FROM silver_stores
UNION ALL SELECT 'silver', 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'silver_orders', count(*) FROM silver_orders
UNION ALL SELECT 'silver', 'silver_inventory', count(*) FROM silver_inventory
UNION ALL SELECT 'silver', 'silver_transactions', count(*) FROM silver_transactions
UNION ALL SELECT 'silver', 'scd2_customers', count(*) FROM scd2_customers
UNION ALL SELECT 'silver', 'scd2_products', count(*) FROM scd2_products
UNION ALL SELECT 'silver', 'scd2_stores', count(*) FROM scd2_stores
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'gold', 'fact_inventory', count(*) FROM fact_inventory
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold', 'dim_stores', count(*) FROM dim_stores
UNION ALL SELECT 'gold', 'dim_calendar', count(*) FROM pos_calendar
UNION ALL SELECT 'audit', 'telemetry_capture', count(*) FROM telemetry_capture

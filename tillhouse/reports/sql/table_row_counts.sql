SELECT 'pos_transactions' AS table_name, count(*) AS row_count, max(ingested_at) AS latest_ingested
FROM pos_transactions
UNION ALL SELECT 'pos_stores', count(*), max(ingested_at) FROM pos_stores
UNION ALL SELECT 'pos_regions', count(*), max(ingested_at) FROM pos_regions
UNION ALL SELECT 'pos_calendar', count(*), max(ingested_at) FROM pos_calendar
UNION ALL SELECT 'pos_returns', count(*), max(ingested_at) FROM pos_returns
UNION ALL SELECT 'order_messages', count(*), max(ingested_at) FROM order_messages
UNION ALL SELECT 'inventory_messages', count(*), max(ingested_at) FROM inventory_messages
UNION ALL SELECT 'customer_docs', count(*), max(snapshot_at) FROM customer_docs
          WHERE snapshot_at = (SELECT max(snapshot_at) FROM customer_docs)
UNION ALL SELECT 'product_docs', count(*), max(snapshot_at) FROM product_docs
          WHERE snapshot_at = (SELECT max(snapshot_at) FROM product_docs)

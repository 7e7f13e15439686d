-- uses: bronze_inventory_parsed
SELECT msg_partition, msg_offset, event_id, store_id, product_id, stock_level AS stock_on_hand,
       reorder_threshold AS reorder_level, restock_flag, event_timestamp AS last_updated, ingested_at
FROM bronze_inventory_parsed
WHERE stock_level >= 0

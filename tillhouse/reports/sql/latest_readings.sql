-- uses: silver_inventory
SELECT store_id, product_id, event_id, stock_on_hand, reorder_level, restock_flag, last_updated,
       coalesce(restock_flag OR stock_on_hand <= reorder_level, false) AS is_low
FROM silver_inventory
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id
    ORDER BY last_updated DESC NULLS LAST, ingested_at DESC, msg_partition DESC, msg_offset DESC
) = 1

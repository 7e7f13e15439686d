-- uses: silver_inventory
SELECT *, coalesce(restock_flag OR stock_on_hand <= reorder_level, false) AS is_low,
       row_number() OVER (PARTITION BY store_id, product_id
                          ORDER BY last_updated, ingested_at, msg_partition, msg_offset)
           AS place
FROM silver_inventory
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND last_updated IS NOT NULL

-- uses: silver_inventory
SELECT store_id, product_id, sum(stock_on_hand)::BIGINT AS current_stock, max(reorder_level) AS reorder_threshold,
       sum(stock_on_hand) <= max(reorder_level) AS is_low_stock
FROM silver_inventory
GROUP BY 1, 2

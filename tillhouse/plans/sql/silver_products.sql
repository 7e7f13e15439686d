-- uses: bronze_products
SELECT * EXCLUDE (source_system) FROM bronze_products WHERE product_id IS NOT NULL AND product_retail_price > 0

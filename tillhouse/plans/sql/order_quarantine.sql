-- uses: bronze_orders_parsed, silver_products
SELECT msg_partition, msg_offset, order_id,
       CASE WHEN json_type(try(decode(msg_value)::JSON)) IS DISTINCT FROM 'OBJECT' THEN 'corrupt_payload'
            ELSE concat_ws(',',
                if(product_id IN (SELECT product_id FROM silver_products), NULL, 'unknown_product'),
                if(quantity > 0, NULL, 'valid_quantity'),
                if(customer_id IS NOT NULL, NULL, 'valid_customer_id'))
       END AS reasons,
       msg_value
FROM bronze_orders_parsed JOIN order_messages USING (msg_partition, msg_offset)
WHERE reasons <> ''

SELECT msg_partition, msg_offset,
       j ->> 'order_id' AS order_id,
       j ->> 'transaction_date' AS transaction_date,
       j ->> 'stock_date' AS stock_date,
       j ->> 'product_id' AS product_id,
       j ->> 'customer_id' AS customer_id,
       j ->> 'store_id' AS store_id,
       CASE WHEN json_type(j, 'quantity') LIKE '%INT' THEN try_cast(j ->> 'quantity' AS INT) END AS quantity,
       CASE WHEN json_type(j, 'unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(j ->> 'unit_price' AS DOUBLE) END AS unit_price,
       try_cast(j ->> 'event_timestamp' AS TIMESTAMPTZ) AS event_timestamp,
       ingested_at
FROM (SELECT *, try(decode(msg_value)::JSON) AS j FROM order_messages)

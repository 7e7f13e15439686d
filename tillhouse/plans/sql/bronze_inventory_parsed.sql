SELECT msg_partition, msg_offset,
       j ->> 'event_id' AS event_id,
       j ->> 'store_id' AS store_id,
       j ->> 'product_id' AS product_id,
       CASE WHEN json_type(j, 'stock_level') LIKE '%INT' THEN try_cast(j ->> 'stock_level' AS INT) END AS stock_level,
       CASE WHEN json_type(j, 'reorder_threshold') LIKE '%INT' THEN try_cast(j ->> 'reorder_threshold' AS INT) END
           AS reorder_threshold,
       CASE WHEN json_type(j, 'restock_flag') = 'BOOLEAN' THEN (j ->> 'restock_flag') = 'true' END AS restock_flag,
       try_cast(j ->> 'event_timestamp' AS TIMESTAMPTZ) AS event_timestamp,
       ingested_at
FROM (SELECT *, try(decode(msg_value)::JSON) AS j FROM inventory_messages)

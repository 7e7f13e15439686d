SELECT feed, msg_partition, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(skipped), 0)::BIGINT AS missing_offsets, count(*) FILTER (skipped > 0) AS gap_count,
       count(*) - count(msg_value) AS null_payloads,
       count(msg_value) FILTER (json_type(try(decode(msg_value)::JSON)) IS DISTINCT FROM 'OBJECT') AS corrupt_payloads,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY feed, msg_partition ORDER BY msg_offset) - 1 AS skipped
    FROM (SELECT 'orders' AS feed, * FROM order_messages UNION ALL SELECT 'inventory', * FROM inventory_messages)
)
GROUP BY 1, 2

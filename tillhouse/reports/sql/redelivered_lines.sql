SELECT source_file_name, ingested_at, count(*) AS line_count, count(*) FILTER (place > 1) AS redelivered_lines,
       100 * count(*) FILTER (place > 1) / count(*) AS redelivered_pct
FROM (
    SELECT *, rank() OVER (PARTITION BY transaction_date, stock_date, product_id, customer_id, store_id, quantity
                           ORDER BY ingested_at, source_file_name) AS place
    FROM pos_transactions
)
GROUP BY 1, 2

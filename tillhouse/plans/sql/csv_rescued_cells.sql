SELECT source_file_name, column_name, raw_value, count(*) AS cell_count
FROM pos_transactions UNPIVOT (raw_value FOR column_name IN (transaction_date, stock_date, quantity))
WHERE NOT CASE column_name
    WHEN 'quantity' THEN regexp_full_match(raw_value, ' *[+-]?\d+ *') AND try_cast(raw_value AS INT) IS NOT NULL
    ELSE regexp_full_match(raw_value, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)? *')
        AND try_cast(trim(raw_value, ' ') AS TIMESTAMP) IS NOT NULL
END
GROUP BY ALL

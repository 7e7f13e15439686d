-- Every till line with its time and quantity typed.
SELECT customer_id, store_id, product_id,
       CASE WHEN regexp_full_match(transaction_date, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)? *')
            THEN try_cast(trim(transaction_date, ' ') AS TIMESTAMPTZ) END AS order_date,
       stock_date,
       CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *') THEN try_cast(quantity AS INT) END AS quantity,
       ingested_at
FROM pos_transactions

-- The rows of the demand backtest, without the forecast.
-- uses: silver_transactions
WITH sold AS (
    SELECT store_id, order_date::DATE AS day, quantity, max(order_date::DATE) OVER () - 27 AS first_day
    FROM silver_transactions
    WHERE store_id IS NOT NULL AND order_date IS NOT NULL
), tested AS (
    SELECT store_id, first_day + unnest(range(28))::INT AS sales_date, sum(quantity) / 364 AS baseline_units
    FROM sold
    WHERE day BETWEEN first_day - 364 AND first_day - 1
    GROUP BY store_id, first_day
)
SELECT t.store_id, sales_date, coalesce(sum(quantity), 0)::BIGINT AS actual_units, baseline_units
FROM tested t LEFT JOIN sold s ON s.store_id = t.store_id AND day = sales_date
GROUP BY ALL

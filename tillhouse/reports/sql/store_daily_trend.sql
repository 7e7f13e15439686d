-- uses: fact_sales, dim_stores
WITH days AS (
    SELECT DISTINCT try_cast(trim(calendar_date, ' ') AS TIMESTAMP)::DATE AS sales_date
    FROM pos_calendar
    WHERE regexp_full_match(calendar_date, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)? *')
), sold AS (
    SELECT store_id, order_date, sum(daily_revenue) AS amount FROM fact_sales GROUP BY 1, 2
)
SELECT s.store_id, sales_date,
       round(coalesce(sum(amount) FILTER (order_date = sales_date), 0), 2) AS revenue,
       round(coalesce(sum(amount) FILTER (order_date > sales_date - 7), 0), 2) AS revenue_7d,
       round(coalesce(sum(amount) FILTER (year(order_date) = year(sales_date)), 0), 2) AS revenue_ytd
FROM dim_stores s
JOIN days ON sales_date IS NOT NULL
LEFT JOIN sold ON sold.store_id = s.store_id AND order_date <= sales_date
GROUP BY 1, 2

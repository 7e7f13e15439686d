-- uses: fact_sales, scd2_customers
SELECT year(order_date)::INT AS sales_year, customer_country, yearly_income, education,
       count(DISTINCT customer_id) AS customers, sum(total_units_sold)::BIGINT AS units,
       coalesce(sum(daily_revenue), 0) AS revenue
FROM fact_sales JOIN scd2_customers USING (customer_id)
WHERE start_at <= order_date::TIMESTAMPTZ AND coalesce(end_at, 'infinity') > order_date::TIMESTAMPTZ
GROUP BY 1, 2, 3, 4

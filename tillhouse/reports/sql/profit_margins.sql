-- uses: fact_sales, dim_products
SELECT round(revenue, 2) AS total_revenue, round(profit, 2) AS total_profit,
       round(100 * profit / nullif(revenue, 0), 2) AS profit_margin_pct
FROM (
    SELECT sum(daily_revenue) AS revenue,
           sum(daily_revenue - total_units_sold * coalesce(product_cost, 0.6 * product_retail_price)) AS profit
    FROM fact_sales LEFT JOIN dim_products USING (product_id)
)

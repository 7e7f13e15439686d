-- uses: fact_sales
WITH months AS (SELECT date_trunc('month', order_date) AS m, sum(daily_revenue) AS revenue FROM fact_sales GROUP BY 1)
SELECT year(a.m)::INT AS current_year, strftime(a.m, '%b') AS month_name, a.revenue AS current_year_revenue,
       b.revenue AS prior_year_revenue, round(100 * (a.revenue - b.revenue) / nullif(b.revenue, 0), 2) AS yoy_growth_pct
FROM months a LEFT JOIN months b ON a.m = b.m + INTERVAL 1 YEAR

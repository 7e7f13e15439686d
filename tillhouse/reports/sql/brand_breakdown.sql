-- uses: fact_sales, dim_products
SELECT coalesce(product_brand, 'Unbranded') AS product_brand, round(sum(daily_revenue), 2) AS brand_revenue,
       sum(total_units_sold)::BIGINT AS total_units_sold
FROM fact_sales JOIN dim_products USING (product_id)
GROUP BY 1

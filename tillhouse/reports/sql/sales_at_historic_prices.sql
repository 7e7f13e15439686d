-- uses: typed_till_lines, scd2_products
SELECT date_trunc('month', order_date)::DATE AS sales_month, coalesce(product_brand, 'Unbranded') AS product_brand,
       sum(if(product_retail_price > 0, quantity, 0))::BIGINT AS priced_units,
       sum(if(product_retail_price > 0, 0, quantity))::BIGINT AS unpriced_units,
       sum(if(product_retail_price > 0, quantity * product_retail_price, 0)) AS revenue,
       sum(if(product_retail_price > 0, quantity * coalesce(product_cost, 0.6 * product_retail_price), 0)) AS cost
FROM typed_till_lines t
LEFT JOIN scd2_products p
    ON t.product_id = p.product_id AND start_at <= order_date AND coalesce(end_at, 'infinity') > order_date
WHERE quantity > 0 AND t.product_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2

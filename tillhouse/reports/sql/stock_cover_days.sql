-- uses: latest_readings, fact_sales
SELECT store_id, product_id, stock_on_hand, coalesce(units, 0)::BIGINT AS units_sold_28d,
       stock_on_hand::DOUBLE * 28 / units AS days_of_cover
FROM latest_readings
LEFT JOIN (
    SELECT store_id, product_id, sum(total_units_sold) AS units
    FROM fact_sales
    WHERE order_date >= (SELECT max(order_date) FROM fact_sales) - 27
    GROUP BY 1, 2
) USING (store_id, product_id)
WHERE store_id IS NOT NULL AND product_id IS NOT NULL

-- uses: scd2_products, fact_sales
SELECT later.product_id, later.start_at AS changed_at, earlier.product_retail_price AS old_price,
       later.product_retail_price AS new_price,
       coalesce(sum(total_units_sold) FILTER (later.start_at::DATE - order_date BETWEEN 1 AND 14), 0)::BIGINT
           AS units_before,
       coalesce(sum(total_units_sold) FILTER (order_date - later.start_at::DATE BETWEEN 1 AND 14), 0)::BIGINT
           AS units_after,
       CASE WHEN last_load - changed_at::DATE > 14
            THEN (units_after / nullif(units_before, 0) - 1) / (new_price / old_price - 1) END AS elasticity,
       coalesce(last_load - changed_at::DATE > 14, false) AS is_complete
FROM (SELECT max(ingested_at)::DATE AS last_load FROM pos_transactions), scd2_products earlier
JOIN scd2_products later ON later.product_id = earlier.product_id AND later.start_at = earlier.end_at
LEFT JOIN fact_sales ON fact_sales.product_id = later.product_id
WHERE old_price > 0 AND new_price > 0 AND old_price <> new_price
GROUP BY 1, 2, 3, 4, last_load

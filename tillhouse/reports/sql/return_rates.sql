-- uses: fact_sales
SELECT product_id, sum(sold)::BIGINT AS units_sold, sum(returned)::BIGINT AS units_returned,
       100 * sum(returned) / nullif(sum(sold), 0) AS return_rate_pct
FROM (
    SELECT product_id, total_units_sold AS sold, 0 AS returned FROM fact_sales
    UNION ALL
    SELECT product_id, 0, try_cast(quantity AS INT) FROM pos_returns
    WHERE product_id IS NOT NULL AND regexp_full_match(quantity, ' *[+-]?\d+ *') AND try_cast(quantity AS INT) > 0
)
GROUP BY 1

-- uses: regional_store_sales
SELECT store_region, store_name, store_city, store_state, regional_revenue AS store_revenue,
       (rank() OVER (PARTITION BY store_region ORDER BY regional_revenue DESC NULLS LAST))::INT AS regional_rank
FROM regional_store_sales
QUALIFY row_number() OVER (
    PARTITION BY store_region
    ORDER BY regional_revenue DESC NULLS LAST, store_name NULLS FIRST, store_city NULLS FIRST, store_state NULLS FIRST
) <= 10

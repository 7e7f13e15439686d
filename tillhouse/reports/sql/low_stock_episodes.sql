-- uses: shelf_timelines
WITH runs AS (
    SELECT store_id, product_id, max(place) + 1 AS place, min(last_updated) AS started_at,
           count(*) AS reading_count, min(stock_on_hand) AS lowest_stock
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY store_id, product_id ORDER BY place) AS run
        FROM shelf_timelines
        WHERE is_low
    )
    GROUP BY store_id, product_id, run
)
SELECT store_id, product_id,
       (row_number() OVER (PARTITION BY store_id, product_id ORDER BY place))::INT AS episode_number,
       started_at, last_updated AS recovered_at, reading_count, lowest_stock
FROM runs LEFT JOIN shelf_timelines USING (store_id, product_id, place)

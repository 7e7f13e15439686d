WITH states AS (
    SELECT * EXCLUDE (source_file_name),
           json_array(store_name, region_id, store_city, store_state, store_phone)::VARCHAR AS state
    FROM pos_stores
    WHERE store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY store_id, ingested_at
        ORDER BY source_file_name DESC, store_name DESC NULLS LAST, region_id DESC NULLS LAST,
                 store_city DESC NULLS LAST, store_state DESC NULLS LAST, store_phone DESC NULLS LAST,
                 store_format DESC NULLS LAST
    ) = 1
), ended AS (
    SELECT *, (SELECT min(b.ingested_at) FROM states b
               WHERE b.store_id = a.store_id AND b.ingested_at > a.ingested_at AND b.state <> a.state) AS end_at
    FROM states a
)
SELECT * EXCLUDE (ingested_at, state, end_at), min(ingested_at) OVER (PARTITION BY store_id, end_at) AS start_at, end_at
FROM ended
QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY store_id, end_at)

-- Every order message with the time at which it counts.
-- uses: bronze_orders_parsed
SELECT *, coalesce(
    CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
           OR regexp_full_match(transaction_date,
                                '(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})T([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
         THEN try_cast(regexp_replace(transaction_date, '(\d+)/(\d+)/(\d+)', '\3-\1-\2') AS TIMESTAMPTZ) END,
    event_timestamp,
    ingested_at
) AS order_date
FROM bronze_orders_parsed

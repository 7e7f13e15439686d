-- uses: scd2_products
SELECT * EXCLUDE (start_at, end_at), start_at AS effective_from FROM scd2_products WHERE end_at IS NULL

-- uses: scd2_customers
SELECT * EXCLUDE (start_at, end_at), start_at AS effective_from FROM scd2_customers WHERE end_at IS NULL

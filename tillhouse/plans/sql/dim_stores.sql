-- uses: scd2_stores
SELECT * EXCLUDE (start_at, end_at), start_at AS effective_from FROM scd2_stores WHERE end_at IS NULL

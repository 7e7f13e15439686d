SELECT source_file_name, ingested_at, count(*) AS file_record_count FROM pos_transactions GROUP BY 1, 2

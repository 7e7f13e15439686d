SELECT calendar_date, source_file_name, ingested_at FROM pos_calendar

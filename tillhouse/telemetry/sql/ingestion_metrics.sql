SELECT step_name AS stream_name, sum(records_processed)::BIGINT AS total_records_ingested,
       round(avg(execution_time_seconds)::DECIMAL(38, 10), 4)::DOUBLE AS avg_duration_sec,
       max(log_timestamp) AS last_stream_sync_utc
FROM audit_logs
WHERE log_timestamp >= (SELECT max(log_timestamp) FROM audit_logs) - INTERVAL 24 HOURS
GROUP BY 1

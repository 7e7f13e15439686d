SELECT log_timestamp, environment, step_name AS query_name, records_processed, execution_time_seconds,
       CASE WHEN execution_time_seconds > 0
            THEN round((records_processed / execution_time_seconds)::DECIMAL(38, 8), 2)::DOUBLE
            ELSE records_processed END AS records_per_second
FROM audit_logs
WHERE status = 'BENCHMARK'

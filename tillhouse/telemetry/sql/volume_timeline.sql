SELECT log_timestamp::DATE AS execution_date, pipeline_name, sum(records_processed)::BIGINT AS daily_records_processed,
       round(avg(execution_time_seconds)::DECIMAL(38, 10), 4)::DOUBLE AS avg_execution_time_sec
FROM audit_logs
WHERE status = 'SUCCESS'
GROUP BY 1, 2

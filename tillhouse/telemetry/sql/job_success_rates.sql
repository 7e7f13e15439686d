SELECT pipeline_name, count(*) AS total_runs, count(*) FILTER (status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       round((100 * successful_runs / total_runs)::DECIMAL(38, 10), 2)::DOUBLE AS success_rate_pct,
       sum(records_processed)::BIGINT AS total_records_processed, max(log_timestamp) AS last_execution_utc
FROM audit_logs
GROUP BY 1

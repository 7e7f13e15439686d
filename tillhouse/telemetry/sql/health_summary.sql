SELECT environment, pipeline_name, step_name, count(*) AS total_log_entries,
       count(*) FILTER (status IN ('SUCCESS', 'COMPLETED')) AS successful_runs,
       count(*) FILTER (status = 'FAILED') AS failed_runs,
       round((100 * successful_runs / nullif(successful_runs + failed_runs, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS success_rate_pct,
       sum(records_processed)::BIGINT AS total_records_processed,
       round(avg(execution_time_seconds)::DECIMAL(38, 10), 2)::DOUBLE AS avg_duration_seconds,
       max(log_timestamp) AS last_execution_utc
FROM audit_logs
GROUP BY 1, 2, 3

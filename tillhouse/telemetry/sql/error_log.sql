SELECT log_timestamp, pipeline_name, step_name, error_message, execution_time_seconds, metadata
FROM audit_logs
WHERE status = 'FAILED' OR error_message IS NOT NULL
ORDER BY 1 DESC, 2, 3, 4 NULLS FIRST, 5 NULLS FIRST, 6 NULLS FIRST
LIMIT 50

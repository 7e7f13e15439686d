SELECT log_timestamp AS failure_time_utc, environment, pipeline_name, step_name, error_message,
       try_cast(metadata AS JSON) ->> 'user' AS user_id, metadata
FROM audit_logs
WHERE status = 'FAILED'

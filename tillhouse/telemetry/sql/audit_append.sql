-- Key order within metadata is not stated here; the tests compare it as parsed JSON.
SELECT log_timestamp, environment, pipeline_name, step_name, upper(status) AS status, records_processed,
       coalesce(execution_time_seconds, 0) AS execution_time_seconds, coalesce(error_message, '') AS error_message,
       completed::VARCHAR AS metadata, completed ->> 'user' AS user_id
FROM (
    SELECT *, if(json_exists(given, 'user'), given, json_merge_patch(given, '{"user": "system"}')) AS completed
    FROM (
        SELECT *, if(json_type(try_cast(metadata AS JSON)) = 'OBJECT', metadata, '{}')::JSON AS given FROM audit_logs
    )
)

-- uses: flow_summaries_by_scope
SELECT event_key, end_time AS log_timestamp, 'dev' AS environment,
       'dlt_pipeline_' || left(pipeline_id, 8) AS pipeline_name, step_name, status, records_processed,
       execution_time_seconds, if(status = 'FAILED', last_message, '') AS error_message,
       json_object('event_key', event_key, 'event_timestamp', strftime(end_time, '%Y-%m-%dT%H:%M:%S.%fZ'),
                   'update_id', update_id, 'pipeline_id', pipeline_id, 'expectations_summary', expectations)::VARCHAR
           AS metadata
FROM flow_summaries_by_scope s
WHERE scope = 'new' AND NOT EXISTS (
    SELECT 1 FROM audit_logs a
    WHERE a.pipeline_name = 'dlt_pipeline_' || left(s.pipeline_id, 8)
      AND (try_cast(a.metadata AS JSON) ->> 'event_key') = s.event_key
      AND a.log_timestamp >= (SELECT max(log_timestamp) FROM audit_logs) - INTERVAL 7 DAYS
)
QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY end_time, flow_name) = 1

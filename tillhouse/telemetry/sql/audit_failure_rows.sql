SELECT event_id, event_timestamp AS log_timestamp, 'dev' AS environment,
       'dlt_pipeline_' || left(coalesce(origin.pipeline_id, ''), 8) AS pipeline_name,
       split_part(coalesce(origin.flow_name, ''), '.', -1) AS step_name, 'FAILED' AS status,
       0::BIGINT AS records_processed,
       (j ->> '$.error.message') || ' | Full Trace: ' || left(coalesce(j ->> '$.error.trace', ''), 3000)
           AS error_message
FROM (SELECT *, try_cast(details AS JSON) AS j FROM flow_events)
WHERE (j ->> '$.error.message') IS NOT NULL

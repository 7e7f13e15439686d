-- The progress events that belong to a table, with their details read.
SELECT event_id, event_timestamp, origin.pipeline_id, origin.update_id, origin.flow_name,
       j ->> '$.flow_progress.status' AS flow_status,
       coalesce(j ->> '$.error.message', message, '') AS text,
       CASE WHEN regexp_full_match(j ->> '$.flow_progress.metrics.num_output_rows', ' *[+-]?\d+ *')
            THEN try_cast(j ->> '$.flow_progress.metrics.num_output_rows' AS BIGINT) END AS output_rows,
       from_json(CASE json_type(e) WHEN 'ARRAY' THEN e WHEN 'OBJECT' THEN json_array(e) END,
                 '[{"name": "VARCHAR", "passed_records": "BIGINT", "failed_records": "BIGINT"}]') AS expectations
FROM (
    SELECT *, try_cast(details AS JSON) AS j,
           json_extract(try_cast(details AS JSON), '$.flow_progress.data_quality.expectations') AS e
    FROM flow_events
)
WHERE event_type = 'flow_progress' AND origin.pipeline_id IS NOT NULL
  AND origin.flow_name <> 'pipelines.flowTimeMetrics.missingFlowName'

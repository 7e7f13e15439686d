-- uses: flow_summary
WITH captured AS (
    SELECT try_cast(metadata AS JSON) ->> 'event_key' AS event_key,
           try_cast(try_cast(metadata AS JSON) ->> 'event_timestamp' AS TIMESTAMPTZ) AS captured_up_to,
           status AS captured_status, records_processed AS captured_records
    FROM audit_logs
    WHERE starts_with(pipeline_name, 'dlt_pipeline')
    QUALIFY row_number() OVER (PARTITION BY event_key
                               ORDER BY captured_up_to DESC, captured_status DESC, captured_records DESC) = 1
)
SELECT event_key, pipeline_id, update_id, flow_name, end_time, status, records_processed, captured_up_to,
       captured_status, captured_records
FROM (FROM flow_summary QUALIFY count(*) OVER (PARTITION BY event_key) = 1)
JOIN captured USING (event_key)
WHERE end_time > captured_up_to

-- Each flow summarised twice: over all its events, and over those since its job was last captured.
-- uses: flow_reports, capture_watermark
SELECT scope, pipeline_id, update_id, flow_name, split_part(flow_name, '.', -1) AS step_name,
       max(event_timestamp) AS end_time,
       if(bool_or(flow_status = 'FAILED' OR text LIKE '%FAILED%' OR text LIKE '%Failed%'), 'FAILED', 'SUCCESS')
           AS status,
       coalesce(max(output_rows), 0) AS records_processed,
       ((epoch_us(max(event_timestamp)) // 1000 - epoch_us(min(event_timestamp)) // 1000 + 5) // 10) / 100
           AS execution_time_seconds,
       last(text ORDER BY event_timestamp, event_id) AS last_message,
       coalesce(last(expectations ORDER BY event_timestamp, event_id) FILTER (len(expectations) > 0), [])
           AS expectations,
       sha256(pipeline_id || '|' || coalesce(update_id, 'None') || '|' || split_part(flow_name, '.', -1)) AS event_key
FROM (
    SELECT 'all' AS scope, * FROM flow_reports
    UNION ALL
    SELECT 'new', r.*
    FROM flow_reports r LEFT JOIN capture_watermark ON pipeline_name = 'dlt_pipeline_' || left(pipeline_id, 8)
    WHERE event_timestamp >= coalesce(last_event_timestamp, '-infinity')
)
GROUP BY scope, pipeline_id, update_id, flow_name

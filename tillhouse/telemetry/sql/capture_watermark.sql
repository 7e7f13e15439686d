SELECT pipeline_name,
       max(try_cast(try_cast(metadata AS JSON) ->> 'event_timestamp' AS TIMESTAMPTZ)) AS last_event_timestamp
FROM audit_logs
GROUP BY 1

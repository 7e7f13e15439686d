SELECT environment, pipeline_name, step_name, s.log_timestamp AS started_at,
       min(a.log_timestamp) FILTER (upper(a.status) = 'STARTED' AND a.log_timestamp > s.log_timestamp) AS restarted_at
FROM (FROM audit_logs WHERE upper(status) = 'STARTED') s
JOIN audit_logs a USING (environment, pipeline_name, step_name)
WHERE a.log_timestamp >= s.log_timestamp
GROUP BY 1, 2, 3, 4
HAVING (min(a.log_timestamp) FILTER (upper(a.status) IN ('SUCCESS', 'COMPLETED', 'FAILED'))
        <= coalesce(restarted_at, 'infinity')) IS NOT TRUE

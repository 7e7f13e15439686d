SELECT environment, pipeline_name, step_name, f.log_timestamp AS failed_at,
       min(s.log_timestamp) FILTER (s.log_timestamp > f.log_timestamp) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(failed_at)) / 1e6 AS recovery_seconds
FROM (FROM audit_logs WHERE status = 'FAILED') f
LEFT JOIN (FROM audit_logs WHERE status IN ('SUCCESS', 'COMPLETED')) s USING (environment, pipeline_name, step_name)
GROUP BY 1, 2, 3, 4

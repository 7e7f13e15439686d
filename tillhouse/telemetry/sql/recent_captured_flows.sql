SELECT * FROM audit_logs
WHERE starts_with(pipeline_name, 'dlt_pipeline')
ORDER BY 1 DESC, 2, 3, 4, 5, 6, 7 NULLS FIRST, 8 NULLS FIRST, 9 NULLS FIRST
LIMIT 20

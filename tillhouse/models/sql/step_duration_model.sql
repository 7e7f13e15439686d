WITH runs AS (
    SELECT step_name, execution_time_seconds AS y, records_processed AS x,
           regr_intercept(y, x) OVER (PARTITION BY step_name) AS fixed_seconds,
           regr_slope(y, x) OVER (PARTITION BY step_name) AS seconds_per_record
    FROM audit_logs
    WHERE status IN ('SUCCESS', 'COMPLETED') AND records_processed > 0 AND execution_time_seconds > 0
), errors AS (
    SELECT *, y - fixed_seconds - seconds_per_record * x AS residual,
           sqrt(avg(residual * residual) OVER (PARTITION BY step_name)) AS rmse_seconds
    FROM runs
)
SELECT step_name, count(*) AS run_count, fixed_seconds, seconds_per_record, rmse_seconds,
       count(*) FILTER (residual > 3 * rmse_seconds + 1e-9) AS slow_runs
FROM errors
GROUP BY ALL
HAVING count(*) >= 5 AND count(DISTINCT x) > 1

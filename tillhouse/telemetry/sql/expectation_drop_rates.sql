-- uses: flow_summary
SELECT end_time::DATE AS run_date, step_name, e.name AS rule_name, count(*) AS report_count,
       sum(coalesce(e.passed_records, 0))::BIGINT AS passed_records,
       sum(coalesce(e.failed_records, 0))::BIGINT AS failed_records,
       100 * failed_records / nullif(passed_records + failed_records, 0) AS drop_rate_pct
FROM (SELECT end_time, step_name, unnest(expectations) AS e FROM flow_summary)
GROUP BY 1, 2, 3

-- uses: customer_timeline
WITH cells AS (
    SELECT * FROM (SELECT * REPLACE (total_children::VARCHAR AS total_children) FROM customer_timeline)
    UNPIVOT INCLUDE NULLS (value FOR field IN (
        customer_name, customer_email, customer_phone, customer_city, customer_state_province, customer_postal_code,
        customer_country, marital_status, yearly_income, total_children, education))
), compared AS (
    SELECT *, coalesce(lag(present) OVER w, false) AS was_present, value IS DISTINCT FROM lag(value) OVER w AS differs
    FROM cells
    WINDOW w AS (PARTITION BY customer_id, field ORDER BY snapshot_at)
)
SELECT customer_id, snapshot_at,
       CASE WHEN NOT was_present THEN 'insert' WHEN NOT present THEN 'delete' ELSE 'update' END AS change_type,
       if(present AND was_present, string_agg(field, ',' ORDER BY field), '') AS changed_columns
FROM compared
WHERE present <> was_present OR differs
GROUP BY customer_id, snapshot_at, present, was_present

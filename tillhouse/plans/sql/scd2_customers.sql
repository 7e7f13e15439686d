-- uses: customer_timeline
WITH states AS (
    SELECT *, json_array(present, customer_city, customer_state_province, customer_postal_code, customer_country,
                         marital_status, yearly_income, total_children, education)::VARCHAR AS state
    FROM customer_timeline
), ended AS (
    SELECT *, (SELECT min(b.snapshot_at) FROM states b
               WHERE b.customer_id = a.customer_id AND b.snapshot_at > a.snapshot_at AND b.state <> a.state) AS end_at
    FROM states a
    WHERE present
)
SELECT * EXCLUDE (snapshot_at, present, state, end_at),
       min(snapshot_at) OVER (PARTITION BY customer_id, end_at) AS start_at, end_at
FROM ended
QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY customer_id, end_at)

-- uses: dim_customers
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email:' || nullif(lower(trim(customer_email, ' ')), '') AS contact FROM dim_customers
    UNION ALL
    SELECT customer_id, 'phone:' || nullif(trim(customer_phone, ' '), '') FROM dim_customers
), reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM dim_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.other JOIN contacts b ON b.contact = a.contact
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY 1

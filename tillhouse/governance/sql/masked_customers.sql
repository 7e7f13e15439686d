-- uses: scd2_customers
SELECT 'data_compliance' AS viewer_group, * FROM scd2_customers
UNION ALL
SELECT 'regional_manager', * REPLACE (
    if(customer_email IS NULL, NULL, '***MASKED_PII***') AS customer_email,
    if(customer_phone IS NULL, NULL, '***MASKED_PII***') AS customer_phone)
FROM scd2_customers

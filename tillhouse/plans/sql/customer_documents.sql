-- Every document of every customer export, typed.
SELECT doc_id,
       j ->> 'customer_id' AS customer_id,
       j ->> 'customer_name' AS customer_name,
       j ->> 'customer_email' AS customer_email,
       j ->> 'customer_phone' AS customer_phone,
       j ->> 'customer_city' AS customer_city,
       j ->> 'customer_state_province' AS customer_state_province,
       j ->> 'customer_postal_code' AS customer_postal_code,
       j ->> 'customer_country' AS customer_country,
       j ->> 'marital_status' AS marital_status,
       j ->> 'yearly_income' AS yearly_income,
       CASE WHEN json_type(j, 'total_children') LIKE '%INT' THEN try_cast(j ->> 'total_children' AS INT) END
           AS total_children,
       j ->> 'education' AS education,
       j ->> 'id' AS id,
       snapshot_at
FROM (SELECT *, try_cast(doc_json AS JSON) AS j FROM customer_docs)

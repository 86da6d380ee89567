SELECT * EXCLUDE (person),
       person ->> '$.name' AS name, try_cast(person ->> '$.dob' AS DATE) AS dob,
       person ->> '$.address.street_address' AS street_address, person ->> '$.address.city' AS city,
       person ->> '$.address.state' AS state, person ->> '$.address.postalcode' AS postalcode,
       person ->> '$.phone' AS phone, person ->> '$.email' AS email_as_sent,
       person ->> '$.employment_status' AS employment_status,
       try_cast(person ->> '$.annual_income' AS DECIMAL(18, 2)) AS annual_income,
       nullif(lower(trim(person ->> '$.email', ' ')), '') AS email,
       coalesce(payment_status IN ('Late', 'Default'), false) AS delinquent
FROM (SELECT *, CASE WHEN json_valid(customer_json) THEN customer_json END AS person FROM credit_records)

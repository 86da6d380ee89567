SELECT sha256(email) AS customer_token, if(suppressed, NULL, decade) AS birth_decade,
       if(suppressed, NULL, state) AS state, if(suppressed, NULL, employment_status) AS employment_status,
       suppressed, credit_product, loan_amount, payment_status, days_past_due
FROM (
    SELECT *, count(DISTINCT email) OVER (PARTITION BY decade, state, employment_status) < 5 AS suppressed
    FROM (SELECT *, (year(dob) // 10 * 10)::INT AS decade FROM credit_people))

SELECT state, (row_number() OVER (PARTITION BY state ORDER BY sum(loan_amount) DESC, email))::INT AS place, email,
       count(*) AS delinquent_loans, sum(loan_amount) AS delinquent_exposure, max(days_past_due) AS worst_days_past_due
FROM credit_people
WHERE delinquent AND loan_amount > 0 AND email IS NOT NULL
GROUP BY state, email
QUALIFY place <= 100

SELECT *, row_number() OVER (ORDER BY worst_days_past_due DESC, exposure DESC, email) AS collections_rank
FROM (
    SELECT lower(trim(customer_json ->> '$.email', ' ')) AS email, count(*) AS loans, sum(loan_amount) AS exposure,
           max(days_past_due) AS worst_days_past_due,
           avg((payment_status IN ('Late', 'Default'))::INT) AS delinquent_share,
           max(last_payment_date) AS last_payment_date,
           avg(monthly_transactions * avg_transaction_amount)::DOUBLE AS avg_monthly_spend
    FROM feed_loans
    GROUP BY ALL)
WHERE email <> ''

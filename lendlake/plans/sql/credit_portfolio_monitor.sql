SELECT credit_product, count(*) AS loans, sum(loan_amount) AS exposure, avg(interest_rate)::DOUBLE AS avg_interest_rate,
       count(*) FILTER (payment_status = 'On Time') AS on_time_loans,
       count(*) FILTER (payment_status = 'Late') AS late_loans,
       count(*) FILTER (payment_status = 'Default') AS default_loans,
       loans - on_time_loans - late_loans - default_loans AS other_loans,
       (late_loans + default_loans) / loans AS delinquency_rate
FROM feed_loans
GROUP BY credit_product

SELECT grouping(record_month, credit_product, state)::INT AS rollup_level, record_month, credit_product, state,
       count(*) AS loans, count(DISTINCT email) AS customers, sum(loan_amount) AS exposure,
       avg(interest_rate)::DOUBLE AS avg_interest_rate, avg(delinquent::INT) AS delinquency_rate
FROM (SELECT *, date_trunc('month', record_ts)::DATE AS record_month FROM credit_people)
GROUP BY CUBE (record_month, credit_product, state)
HAVING loans > 0

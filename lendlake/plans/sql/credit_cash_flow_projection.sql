WITH instalments AS (
    SELECT credit_product, record_ts, loan_amount::DOUBLE AS amount, interest_rate::DOUBLE / 1200 AS r,
           tenor_months AS n, unnest(generate_series(1, tenor_months)) AS k
    FROM credit_records
    WHERE record_ts IS NOT NULL AND loan_amount > 0 AND interest_rate >= 0 AND tenor_months BETWEEN 1 AND 360),
balances AS (
    SELECT *, if(r = 0, amount / n, amount * r / (1 - pow(1 + r, -n))) AS payment,
           if(r = 0, payment * (n - k + 1), payment * (1 - pow(1 + r, k - 1 - n)) / r) AS opening
    FROM instalments)
SELECT credit_product, (date_trunc('month', record_ts) + to_months(k::INT))::DATE AS due_month,
       count(*) AS instalments, sum(payment - opening * r) AS principal, sum(opening * r) AS interest
FROM balances
GROUP BY ALL

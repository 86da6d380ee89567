SELECT timezone('UTC', date_trunc('hour', timezone('UTC', transaction_ts))) AS hour_start, approved, count(*) AS cnt,
       sum(amount) AS total_amount, sum(amount)::DOUBLE / count(amount) AS avg_amount
FROM typed_staging
WHERE transaction_ts IS NOT NULL
GROUP BY ALL

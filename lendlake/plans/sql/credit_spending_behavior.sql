SELECT common_category, count(*) AS records, avg(monthly_transactions) AS avg_monthly_transactions,
       avg(avg_transaction_amount)::DOUBLE AS avg_ticket,
       sum(monthly_transactions * avg_transaction_amount) AS total_monthly_spend,
       avg(monthly_transactions * avg_transaction_amount)::DOUBLE AS avg_monthly_spend
FROM credit_records
GROUP BY common_category

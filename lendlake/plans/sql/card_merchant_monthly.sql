SELECT merchant_id, date_trunc('month', timezone('UTC', transaction_ts))::DATE AS tx_month, currency,
       count(*) AS transactions, avg(approved::INT) AS approval_rate, count(DISTINCT card_number) AS cards,
       coalesce(sum(amount) FILTER (approved AND transaction_type = 'PURCHASE'), 0) AS purchase_amount,
       coalesce(sum(amount) FILTER (approved AND transaction_type = 'REFUND'), 0) AS refund_amount,
       purchase_amount - refund_amount AS net_amount
FROM card_transactions
GROUP BY 1, 2, 3

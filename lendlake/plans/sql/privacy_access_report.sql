WITH wanted AS (SELECT * FROM distinct_requests WHERE request_type = 'ACCESS')
SELECT request_id, 'card_transactions' AS source_table, transaction_id::VARCHAR AS record_id,
       timezone('UTC', transaction_ts)::DATE AS record_date, amount::DECIMAL(38, 2) AS amount
FROM wanted JOIN card_transactions USING (card_number)
UNION ALL
SELECT request_id, 'credit_records', txid, record_ts::DATE, loan_amount FROM wanted JOIN credit_people USING (email)

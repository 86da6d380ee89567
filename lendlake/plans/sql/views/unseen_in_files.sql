SELECT transaction_id, transaction_type, amount, currency, transaction_ts, approved, card_number, merchant_id,
       source_file, (SELECT now FROM clock) AS loaded_at
FROM card_records r
WHERE origin = 'file' AND NOT EXISTS (SELECT 1 FROM card_transactions t WHERE t.transaction_id = r.transaction_id)
QUALIFY transaction_id IS NULL OR rank() OVER (PARTITION BY transaction_id ORDER BY arrived_at, source_file) = 1

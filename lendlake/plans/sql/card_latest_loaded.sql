SELECT *
FROM card_transactions
ORDER BY loaded_at DESC, transaction_id, transaction_type, amount, currency, transaction_ts, approved, card_number,
         merchant_id, source_file
LIMIT 20

SELECT *
FROM card_transactions
WHERE amount > 10000
ORDER BY amount DESC, transaction_id, transaction_type, currency, transaction_ts, approved, card_number, merchant_id,
         source_file, loaded_at
LIMIT 50

SELECT *
FROM card_transactions
QUALIFY transaction_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at DESC, transaction_type, amount, currency, transaction_ts, approved, card_number, merchant_id,
             source_file)

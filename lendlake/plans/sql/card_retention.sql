SELECT * FROM card_transactions WHERE transaction_ts IS NULL OR transaction_ts >= TIMESTAMPTZ '2023-01-15 03:00:00+00'

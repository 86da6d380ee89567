SELECT * REPLACE (if(regexp_full_match(card_number, '[0-9a-f]{64}'), card_number, sha256(card_number)) AS card_number)
FROM upserted_transactions
WHERE transaction_ts IS NULL OR transaction_ts >= TIMESTAMPTZ '2023-01-15 03:00:00+00'

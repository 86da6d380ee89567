SELECT sha256(card_number) AS card_token, card_number[:6] || '******' || right(card_number, 4) AS card_number_masked,
       count(*) AS transactions, count(*) FILTER (NOT approved) AS declined, count(DISTINCT merchant_id) AS merchants,
       coalesce(sum(amount) FILTER (approved AND transaction_type = 'PURCHASE' AND currency = 'USD'), 0) AS usd_spend,
       max(transaction_ts) AS last_tx_ts
FROM card_transactions
WHERE card_number IS NOT NULL
GROUP BY card_number

SELECT *, concat_ws(',',
    CASE WHEN transaction_id IS NULL THEN 'missing_id'
         WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'duplicate_id' END,
    CASE WHEN coalesce(amount, 0) <= 0 THEN 'invalid_amount' WHEN amount > 10000 THEN 'outlier_amount' END,
    CASE WHEN currency IS DISTINCT FROM 'USD' THEN 'invalid_currency' END,
    CASE WHEN card_number IS NULL THEN 'missing_card'
         WHEN NOT regexp_full_match(card_number, '[0-9]+') THEN 'malformed_card' END) AS reasons
FROM card_transactions
QUALIFY reasons <> ''

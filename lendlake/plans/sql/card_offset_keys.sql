SELECT * FROM card_transactions
UNION ALL
SELECT * EXCLUDE (ingested_at, row_id, pending) REPLACE (transaction_id + 1000000000 AS transaction_id)
FROM staged_changes
WHERE transaction_id IS NOT NULL

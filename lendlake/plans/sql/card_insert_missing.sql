SELECT * FROM card_transactions
UNION ALL
SELECT c.* EXCLUDE (ingested_at, row_id, pending)
FROM staged_changes c ANTI JOIN card_transactions USING (transaction_id)

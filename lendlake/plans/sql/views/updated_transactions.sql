SELECT t.* FROM card_transactions t ANTI JOIN last_changes USING (transaction_id)
UNION ALL
SELECT c.* EXCLUDE (first_file) REPLACE (t.source_file AS source_file)
FROM card_transactions t JOIN last_changes c ON c.transaction_id = t.transaction_id

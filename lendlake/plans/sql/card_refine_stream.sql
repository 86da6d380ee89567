SELECT * FROM updated_transactions
UNION ALL
SELECT c.* EXCLUDE (first_file) REPLACE (if(c.transaction_id IS NULL, c.source_file, first_file) AS source_file)
FROM last_changes c ANTI JOIN card_transactions USING (transaction_id)

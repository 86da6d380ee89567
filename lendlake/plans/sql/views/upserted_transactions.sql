SELECT * FROM updated_transactions
UNION ALL
SELECT c.* EXCLUDE (first_file) FROM last_changes c ANTI JOIN card_transactions USING (transaction_id)

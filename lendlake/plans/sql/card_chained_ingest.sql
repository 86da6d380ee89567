SELECT * FROM card_transactions
UNION ALL
SELECT * FROM unseen_in_files

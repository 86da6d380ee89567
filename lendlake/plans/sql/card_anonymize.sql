SELECT * REPLACE (sha256(card_number) AS card_number) FROM card_transactions

SELECT * RENAME (card_number AS card_number_masked)
FROM (
    SELECT * EXCLUDE (loaded_at) REPLACE (card_number[:6] || '******' || right(card_number, 4) AS card_number)
    FROM card_transactions)

SELECT * RENAME (card_number AS card_number_masked)
FROM (SELECT * EXCLUDE (loaded_at) REPLACE ('AUDITOR_MASKED' AS card_number) FROM card_transactions)

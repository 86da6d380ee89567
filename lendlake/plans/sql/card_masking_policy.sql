SELECT 'DATA_ENG' AS role_name, * REPLACE (card_number[:6] || '******' || right(card_number, 4) AS card_number)
FROM card_transactions
UNION ALL
SELECT 'AUDITOR_ROLE', * REPLACE ('****MASKED****' AS card_number) FROM card_transactions

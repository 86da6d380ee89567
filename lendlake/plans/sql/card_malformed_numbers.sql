SELECT card_number, count(*) AS cnt
FROM card_transactions
WHERE NOT regexp_full_match(card_number, '[0-9]+')
GROUP BY ALL

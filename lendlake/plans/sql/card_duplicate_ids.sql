SELECT transaction_id, count(*) AS cnt
FROM card_transactions
GROUP BY transaction_id
HAVING cnt > 1
ORDER BY cnt DESC, transaction_id NULLS LAST
LIMIT 50

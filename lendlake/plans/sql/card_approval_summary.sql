SELECT approved, count(*) AS cnt, sum(amount)::DOUBLE / count(amount) AS avg_amount FROM card_transactions GROUP BY ALL

SELECT approved, count(*) AS cnt, sum(amount)::DOUBLE / count(amount) AS avg_amount
FROM card_records
WHERE origin = 'file'
GROUP BY approved

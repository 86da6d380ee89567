SELECT 'staging' AS consumer, count(*) AS row_count, sum(transaction_id)::DECIMAL(38, 0) AS id_sum,
       sum(amount) AS amount_sum
FROM card_records WHERE origin = 'file'
UNION ALL
SELECT 'shifted', count(*), sum(transaction_id + 1000000000)::DECIMAL(38, 0), sum(amount)
FROM card_records WHERE origin = 'file' AND transaction_id IS NOT NULL
UNION ALL
SELECT 'merged', count(*), sum(transaction_id)::DECIMAL(38, 0), sum(amount) FROM unseen_in_files

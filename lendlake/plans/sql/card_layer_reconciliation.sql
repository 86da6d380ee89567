WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS staged_rows
    FROM staged_changes
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, row_id DESC) = 1)
SELECT s.transaction_id, staged_rows, count(t.transaction_id) AS table_rows,
       CASE WHEN count(t.transaction_id) = 0 THEN 'missing'
            WHEN bool_and(
                (s.transaction_type, s.amount, s.currency, s.transaction_ts, s.approved, s.card_number, s.merchant_id)
                IS NOT DISTINCT FROM
                (t.transaction_type, t.amount, t.currency, t.transaction_ts, t.approved, t.card_number, t.merchant_id))
            THEN 'in_sync' ELSE 'differs' END AS status,
       pending
FROM latest s LEFT JOIN card_transactions t ON t.transaction_id = s.transaction_id
GROUP BY s.transaction_id, staged_rows, pending

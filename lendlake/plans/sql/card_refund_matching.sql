WITH refunds AS (
    SELECT *, row_number() OVER () AS n FROM card_transactions WHERE approved AND transaction_type = 'REFUND'),
purchases AS (SELECT * FROM card_transactions WHERE approved AND transaction_type = 'PURCHASE')
SELECT r.transaction_id AS refund_id, r.merchant_id, r.transaction_ts AS refund_ts, r.amount AS refund_amount,
       p.transaction_ts IS NOT NULL AS matched, p.transaction_id AS purchase_id, p.transaction_ts AS purchase_ts,
       p.amount AS purchase_amount
FROM refunds r
LEFT JOIN purchases p
       ON p.card_number = r.card_number AND p.merchant_id = r.merchant_id AND p.transaction_ts <= r.transaction_ts
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY p.transaction_ts DESC, p.transaction_id, p.amount) = 1

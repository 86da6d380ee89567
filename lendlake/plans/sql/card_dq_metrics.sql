WITH counts AS (
    SELECT count(*) AS n, count(transaction_id) AS with_id, count(*) FILTER (amount > 0) AS with_amount,
           count(*) FILTER (currency = 'USD') AS in_dollars
    FROM card_transactions)
SELECT DATE '2026-01-15' AS metric_date, metric_name,
       if(detail IS NULL OR n > 0, good, NULL) AS metric_value,
       CASE WHEN detail IS NULL THEN '{"note":"snapshot"}'
            WHEN n = 0 THEN '{"total":0}'
            ELSE printf('{"%s":%d,"total":%d}', detail, n - good, n) END AS details,
       if(detail IS NULL, NULL, n) AS total,
       if(detail IS NULL OR n = 0, NULL, n - good) AS defects,
       (SELECT now FROM clock) AS recorded_at
FROM counts, LATERAL (VALUES
    ('completeness_transaction_id', 'missing_tx_id', with_id), ('valid_amounts', 'invalid_amounts', with_amount),
    ('valid_currency', 'invalid_currency', in_dollars), ('dq_snapshot_total', NULL, n)) m(metric_name, detail, good)

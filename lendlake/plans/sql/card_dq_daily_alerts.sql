WITH days AS (
    SELECT timezone('UTC', loaded_at)::DATE AS load_date, metric_name, count(*) AS total,
           count(*) FILTER (good IS NOT TRUE) AS defects
    FROM card_transactions, LATERAL (VALUES
        ('completeness_transaction_id', transaction_id IS NOT NULL), ('valid_amounts', amount > 0),
        ('valid_currency', currency = 'USD')) m(metric_name, good)
    GROUP BY ALL)
SELECT d.*, d.defects / d.total AS defect_rate, sum(p.defects) / sum(p.total) AS baseline_rate,
       coalesce(20 * (d.defects * sum(p.total) - sum(p.defects) * d.total) > d.total * sum(p.total), false) AS alert
FROM days d
LEFT JOIN days p ON p.metric_name = d.metric_name AND p.load_date BETWEEN d.load_date - 7 AND d.load_date - 1
GROUP BY d.load_date, d.metric_name, d.total, d.defects

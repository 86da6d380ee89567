WITH sides AS (
    SELECT false AS is_feed, * FROM credit_records
    UNION ALL BY NAME
    SELECT true AS is_feed, * FROM feed_lines
    WHERE line_id NOT IN (SELECT line_id FROM feed_violations WHERE violation NOT IN ('missing_key', 'null_value'))),
numbers AS (
    SELECT is_feed, n.* FROM sides, LATERAL (VALUES
        ('loan_amount', loan_amount), ('interest_rate', interest_rate), ('tenor_months', tenor_months),
        ('days_past_due', days_past_due), ('monthly_transactions', monthly_transactions),
        ('avg_transaction_amount', avg_transaction_amount)) n(field, value)),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY field ORDER BY value) AS up_to, count(*) OVER (PARTITION BY field) AS filled
    FROM numbers WHERE NOT is_feed AND value IS NOT NULL),
cuts AS (SELECT field, k, min(value) AS cut FROM ranked, range(1, 10) r(k) WHERE 10 * up_to >= k * filled GROUP BY ALL),
buckets AS (
    SELECT field, bucket, count(*) FILTER (NOT is_feed) AS baseline_rows, count(*) FILTER (is_feed) AS feed_rows
    FROM (
        SELECT is_feed, field, CASE WHEN value IS NOT NULL THEN
            (SELECT count(*) FROM cuts WHERE cuts.field = numbers.field AND cut < value)::VARCHAR END AS bucket
        FROM numbers
        UNION ALL
        SELECT is_feed, l.* FROM sides, LATERAL (VALUES
            ('credit_product', credit_product), ('payment_status', payment_status),
            ('common_category', common_category)) l(field, bucket))
    GROUP BY ALL)
SELECT * EXCLUDE (b, f), sum((f - b) * ln(f / b)) OVER (PARTITION BY field) AS stability_index
FROM (
    SELECT *, (baseline_rows + 0.5)::DOUBLE / sum(baseline_rows + 0.5) OVER (PARTITION BY field) AS b,
           (feed_rows + 0.5)::DOUBLE / sum(feed_rows + 0.5) OVER (PARTITION BY field) AS f
    FROM buckets)

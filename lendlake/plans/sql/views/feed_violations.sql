SELECT line_id, '*' AS field, 'bad_json' AS violation FROM feed_lines WHERE record IS NULL
UNION ALL
SELECT line_id, field,
       CASE WHEN kind IS NULL THEN if(field = 'last_payment_date', NULL, 'missing_key')
            WHEN kind = 'NULL' THEN if(field = 'last_payment_date', NULL, 'null_value')
            WHEN value IS NULL THEN 'bad_value'
            WHEN length(value) > longest THEN 'too_long' END AS violation
FROM (
    SELECT line_id, f.*, json_type(record, '$.' || f.field) AS kind
    FROM feed_lines, LATERAL (VALUES
        ('txid', txid, 255), ('timestamp', record_ts::VARCHAR, NULL), ('credit_product', credit_product, 100),
        ('loan_amount', loan_amount::VARCHAR, NULL), ('interest_rate', interest_rate::VARCHAR, NULL),
        ('tenor_months', tenor_months::VARCHAR, NULL), ('payment_status', payment_status, 50),
        ('days_past_due', days_past_due::VARCHAR, NULL), ('last_payment_date', last_payment_date::VARCHAR, NULL),
        ('monthly_transactions', monthly_transactions::VARCHAR, NULL),
        ('avg_transaction_amount', avg_transaction_amount::VARCHAR, NULL),
        ('common_category', common_category, 100), ('customer', customer_json, NULL)) f(field, value, longest)
    WHERE record IS NOT NULL)
WHERE violation IS NOT NULL

WITH newest AS (
    SELECT * REPLACE (CASE WHEN json_valid(customer_json) THEN nullif(customer_json, 'null') END AS customer_json)
    FROM (SELECT * FROM credit_records UNION ALL BY NAME SELECT * FROM strict_lines) r
    QUALIFY txid IS NULL OR 1 = row_number() OVER (
        PARTITION BY txid
        ORDER BY record_ts DESC, line_id DESC, credit_product, loan_amount, interest_rate, tenor_months, payment_status,
                 days_past_due, last_payment_date, monthly_transactions, avg_transaction_amount, common_category,
                 r.customer_json))
SELECT * EXCLUDE (line_id)
         REPLACE (regexp_replace(json_normalize(customer_json), '(\d)\.0([,}])', '\1\2', 'g') AS customer_json),
       customer_json ->> '$.address.city' AS customer_city
FROM newest

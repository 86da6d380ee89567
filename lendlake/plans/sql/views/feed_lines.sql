SELECT line_id, feed_file, record,
       record ->> '$.txid' AS txid,
       try_cast(regexp_replace(record ->> '$.timestamp', '(\.\d{6})\d+', '\1') AS TIMESTAMP) AS record_ts,
       record ->> '$.credit_product' AS credit_product,
       try_cast(record ->> '$.loan_amount' AS DECIMAL(18, 2)) AS loan_amount,
       try_cast(record ->> '$.interest_rate' AS DECIMAL(5, 2)) AS interest_rate,
       try_cast(record ->> '$.tenor_months' AS BIGINT) AS tenor_months,
       record ->> '$.payment_status' AS payment_status,
       try_cast(record ->> '$.days_past_due' AS BIGINT) AS days_past_due,
       try_cast(record ->> '$.last_payment_date' AS DATE) AS last_payment_date,
       try_cast(record ->> '$.monthly_transactions' AS BIGINT) AS monthly_transactions,
       try_cast(record ->> '$.avg_transaction_amount' AS DECIMAL(10, 2)) AS avg_transaction_amount,
       record ->> '$.common_category' AS common_category,
       nullif((record -> '$.customer')::VARCHAR, 'null') AS customer_json
FROM (
    SELECT *, CASE WHEN json_valid(line_text) AND ltrim(line_text) LIKE '{%' THEN line_text END AS record
    FROM credit_feed
    WHERE regexp_matches(line_text, '\S'))

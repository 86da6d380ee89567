SELECT email, count(*) OVER w AS records, count(*) FILTER (delinquent) OVER w AS delinquent_records,
       max(days_past_due) OVER w AS worst_days_past_due, record_ts AS latest_ts, txid AS latest_txid,
       payment_status AS latest_status
FROM credit_people
WHERE email IS NOT NULL AND record_ts IS NOT NULL
WINDOW w AS (PARTITION BY email)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY record_ts DESC, txid, payment_status) = 1

SELECT txid, count(*) AS copies, count(DISTINCT r) AS versions, min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM credit_records r
WHERE txid IS NOT NULL
GROUP BY txid
HAVING copies > 1

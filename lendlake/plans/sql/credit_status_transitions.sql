WITH observations AS (
    SELECT email, record_ts, CASE WHEN bool_or(payment_status = 'Default') THEN 'Default'
                                  WHEN bool_or(payment_status = 'Late') THEN 'Late' ELSE 'On Time' END AS to_status
    FROM credit_people
    WHERE email IS NOT NULL AND record_ts IS NOT NULL AND payment_status IN ('On Time', 'Late', 'Default')
    GROUP BY email, record_ts)
SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM (SELECT lag(to_status) OVER (PARTITION BY email ORDER BY record_ts) AS from_status, to_status FROM observations)
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status

SELECT payment_status,
       CASE WHEN days_past_due = 0 THEN '0' WHEN days_past_due BETWEEN 1 AND 30 THEN '1-30'
            WHEN days_past_due BETWEEN 31 AND 60 THEN '31-60' WHEN days_past_due BETWEEN 61 AND 90 THEN '61-90'
            WHEN days_past_due > 90 THEN '91+' ELSE 'unknown' END AS dpd_band,
       count(*) AS loans, sum(loan_amount) AS exposure
FROM credit_records
GROUP BY ALL

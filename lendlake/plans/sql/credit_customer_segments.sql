SELECT CASE WHEN dob <= DATE '1966-01-15' THEN '60+' WHEN dob <= DATE '1981-01-15' THEN '45-59'
            WHEN dob <= DATE '1996-01-15' THEN '30-44' WHEN dob <= DATE '2008-01-15' THEN '18-29'
            ELSE 'unknown' END AS age_band,
       CASE WHEN annual_income < 50000 THEN 'low' WHEN annual_income < 100000 THEN 'middle'
            WHEN annual_income IS NOT NULL THEN 'high' ELSE 'unknown' END AS income_band,
       employment_status, count(*) AS records,
       avg(monthly_transactions * avg_transaction_amount)::DOUBLE AS avg_monthly_spend
FROM credit_people
GROUP BY ALL

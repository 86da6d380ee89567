SELECT timezone('UTC', arrived_at)::DATE AS ingestion_date, currency, count(*) AS records,
       count(*) FILTER (sent % 1 <> 0) AS rounded_records, sum(sent) AS sent_total, sum(amount) AS stored_total,
       stored_total::DECIMAL(38, 2) - sent_total AS difference
FROM (
    SELECT *, try_cast(if(amount IS NULL, NULL, raw_json) ->> '$.transaction.amount' AS DECIMAL(38, 2)) AS sent
    FROM card_records
    WHERE origin = 'staging')
WHERE sent IS NOT NULL
GROUP BY 1, 2

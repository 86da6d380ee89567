SELECT timezone('UTC', date_trunc('hour', timezone('UTC', ingested_at))) AS hour_start, count(*) AS total,
       count(*) - count(transaction_id) AS missing_tx_id, count(*) - count(transaction_ts) AS missing_ts,
       count(*) - count(card_number) AS missing_card, count(*) FILTER (coalesce(amount, 0) <= 0) AS invalid_amounts,
       count(*) FILTER (currency IS DISTINCT FROM 'USD') AS invalid_currency,
       count(*) FILTER (NOT regexp_full_match(card_number, '[0-9]+')) AS malformed_card
FROM typed_staging
GROUP BY ALL

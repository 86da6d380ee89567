SELECT load_month, len(lags) AS transactions, len([x FOR x IN lags IF x < 0]) AS future_rows,
       len([x FOR x IN lags IF x > 86400]) AS late_rows, lags[(50 * len(lags) + 99) // 100] AS p50_seconds,
       lags[(95 * len(lags) + 99) // 100] AS p95_seconds, lags[(99 * len(lags) + 99) // 100] AS p99_seconds
FROM (
    SELECT date_trunc('month', timezone('UTC', loaded_at))::DATE AS load_month,
           list_sort(list(floor((epoch_us(loaded_at) - epoch_us(transaction_ts)) * 0.000001)::BIGINT)) AS lags
    FROM card_transactions
    WHERE transaction_ts IS NOT NULL
    GROUP BY ALL)

WITH hours AS (
    SELECT to_timestamp(3600 * unnest(generate_series(
        ceil(epoch_us(min(loaded_at)) / 3600e6)::BIGINT, (SELECT epoch(now) / 3600 FROM clock)::BIGINT))) AS recorded_at
    FROM card_transactions),
sizes AS (SELECT DISTINCT loaded_at, count(*) OVER (ORDER BY loaded_at) AS metric_value FROM card_transactions)
SELECT recorded_at, timezone('UTC', recorded_at)::DATE AS metric_date, 'dq_snapshot_total' AS metric_name,
       metric_value, '{"note":"snapshot"}' AS details
FROM hours ASOF JOIN sizes ON recorded_at >= loaded_at

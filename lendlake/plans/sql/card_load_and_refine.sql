WITH staged AS (
    SELECT * FROM card_records WHERE origin = 'staging' OR source_file NOT IN (SELECT source_file FROM card_staging)),
in_order AS (
    SELECT *, row_number() OVER (ORDER BY origin = 'file', arrived_at, if(origin = 'file', source_file, ''), row_id) AS n
    FROM staged
    WHERE source_file NOT IN (SELECT source_file FROM consumed_files)),
net AS (
    SELECT transaction_id, transaction_type, amount, currency, transaction_ts, approved, card_number, merchant_id,
           if(transaction_id IS NULL, source_file, arg_min(source_file, n) OVER same_id) AS source_file,
           (SELECT now FROM clock) AS loaded_at
    FROM in_order
    WINDOW same_id AS (PARTITION BY transaction_id)
    QUALIFY transaction_id IS NULL OR n = max(n) OVER same_id)
SELECT *, (SELECT count(*) FROM staged) AS staging_rows, 0::BIGINT AS pending_rows
FROM (
    SELECT t.* FROM card_transactions t ANTI JOIN net USING (transaction_id)
    UNION ALL
    SELECT c.* REPLACE (t.source_file AS source_file) FROM card_transactions t JOIN net c USING (transaction_id)
    UNION ALL
    SELECT c.* FROM net c ANTI JOIN card_transactions USING (transaction_id))

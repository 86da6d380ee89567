-- Staging rows in the columns of the analytical table, followed by their order and whether they are pending.
SELECT transaction_id, transaction_type, amount, currency, transaction_ts, approved, card_number, merchant_id,
       source_file, (SELECT now FROM clock) AS loaded_at, ingested_at, row_id,
       source_file NOT IN (SELECT source_file FROM consumed_files) AS pending
FROM typed_staging

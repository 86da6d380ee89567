SELECT source_file, row_id AS file_row, (SELECT now FROM clock) AS ingested_at, raw_json, transaction_id, card_number
FROM card_records
WHERE origin = 'file' AND source_file NOT IN (SELECT source_file FROM card_staging)

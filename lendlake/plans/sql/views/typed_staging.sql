SELECT row_id, source_file, element, object_type, transaction_id, transaction_type, amount, currency,
       transaction_ts, approved, card_number, merchant_id, arrived_at AS ingested_at
FROM card_records
WHERE origin = 'staging'

SELECT row_id, card_number, transaction_id, amount, currency, approved, transaction_type AS tx_type,
       timestamp_text AS tx_timestamp, arrived_at AS ingested_at
FROM card_records
WHERE origin = 'staging'

SELECT row_id, transaction_id, amount, transaction_type AS tx_type FROM typed_staging WHERE amount < 600

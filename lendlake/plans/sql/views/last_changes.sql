SELECT * EXCLUDE (ingested_at, row_id, pending),
       first_value(source_file) OVER (PARTITION BY transaction_id ORDER BY ingested_at, row_id) AS first_file
FROM staged_changes
WHERE pending
QUALIFY transaction_id IS NULL
     OR row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC, row_id DESC) = 1

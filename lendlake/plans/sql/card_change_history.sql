SELECT transaction_id, row_number() OVER w AS version, transaction_type, amount, currency, transaction_ts, approved,
       card_number, merchant_id, source_file, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM (
    SELECT *, struct_pack(transaction_type, amount, currency, transaction_ts, approved, card_number, merchant_id) AS v
    FROM typed_staging
    WHERE transaction_id IS NOT NULL
    QUALIFY v IS DISTINCT FROM lag(v) OVER (PARTITION BY transaction_id ORDER BY ingested_at, row_id))
WINDOW w AS (PARTITION BY transaction_id ORDER BY ingested_at, row_id)

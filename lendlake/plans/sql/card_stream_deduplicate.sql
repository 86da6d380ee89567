WITH payloads AS (SELECT * EXCLUDE (row_id, source_file, element, object_type, ingested_at) FROM typed_staging)
SELECT DISTINCT * FROM payloads WHERE transaction_id IS NOT NULL
UNION ALL
SELECT * FROM payloads WHERE transaction_id IS NULL

SELECT origin, row_id, source_file, arrived_at, raw_json,
       try_cast(v[1] AS BIGINT) AS element, v[2] AS object_type,
       try_cast(v[3] AS BIGINT) AS transaction_id, v[4] AS transaction_type,
       try_cast(v[5] AS DECIMAL(38, 0)) AS amount, v[6] AS currency,
       try_cast(regexp_replace(v[7], '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) AS transaction_ts,
       CASE v[8] WHEN 'true' THEN true WHEN 'false' THEN false END AS approved,
       v[9] AS card_number, try_cast(v[10] AS BIGINT) AS merchant_id, v[7] AS timestamp_text
FROM (
    SELECT *, [nullif(nullif(x, 'NULL'), '') FOR x IN json_extract_string(
        CASE WHEN json_valid(raw_json) THEN raw_json END,
        ['$.element', '$.object', '$.transaction.id', '$.transaction.type', '$.transaction.amount',
         '$.transaction.currency', '$.transaction.timestamp', '$.transaction.approved', '$.card.number',
         '$.merchant.id'])] AS v
    FROM (
        SELECT 'staging' AS origin, row_id, source_file, ingested_at AS arrived_at, raw_json FROM card_staging
        UNION ALL
        SELECT 'file', file_row, source_file, modified_at, raw_json FROM file_elements WHERE NOT repeats_key))

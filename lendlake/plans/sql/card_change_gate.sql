SELECT count(*) > 0 AS has_data, count(*) AS pending_rows, count(DISTINCT source_file) AS pending_files,
       min(ingested_at) AS oldest_ingested_at
FROM card_staging
WHERE source_file NOT IN (SELECT source_file FROM consumed_files)

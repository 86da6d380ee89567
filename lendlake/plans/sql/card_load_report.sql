SELECT file_name,
       CASE WHEN skipped THEN 'SKIPPED' WHEN bad THEN 'BAD_FILE'
            WHEN bool_or(repeats_key) THEN 'PARTIAL' ELSE 'LOADED' END AS status,
       count(file_row) AS rows_parsed,
       count(*) FILTER (NOT repeats_key) AS rows_loaded,
       count(*) FILTER (repeats_key) AS rows_rejected
FROM (
    SELECT file_name, file_name IN (SELECT source_file FROM card_staging) AS skipped,
           CASE WHEN json_valid(file_text) THEN json_type(file_text) <> 'ARRAY' ELSE true END AS bad
    FROM card_files)
LEFT JOIN file_elements ON source_file = file_name AND NOT skipped
GROUP BY file_name, skipped, bad

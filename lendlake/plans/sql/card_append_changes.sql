SELECT * EXCLUDE (ingested_at, row_id, pending) FROM staged_changes

SELECT *, 'INSERT' AS action FROM typed_staging WHERE source_file NOT IN (SELECT source_file FROM consumed_files)

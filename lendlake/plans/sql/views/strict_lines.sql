SELECT * EXCLUDE (feed_file, record) FROM feed_lines ANTI JOIN feed_violations USING (line_id)

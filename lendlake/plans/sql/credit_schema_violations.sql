SELECT *, violation NOT IN ('missing_key', 'null_value') AS fails_lenient FROM feed_violations

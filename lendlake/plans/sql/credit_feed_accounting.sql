SELECT f.feed_file, count(*) AS lines, count(*) - count(l.line_id) AS blank_lines,
       count(l.line_id) - count(refused) AS strict_lines, count(*) FILTER (NOT refused) AS lenient_only_lines,
       count(*) FILTER (refused) AS rejected_lines
FROM credit_feed f
LEFT JOIN feed_lines l ON l.line_id = f.line_id
LEFT JOIN (
    SELECT line_id, bool_or(violation NOT IN ('missing_key', 'null_value')) AS refused
    FROM feed_violations
    GROUP BY line_id) v ON v.line_id = f.line_id
GROUP BY f.feed_file

WITH stops AS (
    SELECT feed_file, line_id AS first_bad_line_id,
           if(violation IN ('bad_json', 'missing_key'), violation, 'bad_value') AS reason
    FROM credit_feed JOIN feed_violations USING (line_id)
    QUALIFY row_number() OVER (PARTITION BY feed_file ORDER BY line_id, reason = 'bad_value') = 1)
SELECT f.feed_file, count(line_id) AS record_lines,
       count(line_id) FILTER (line_id < first_bad_line_id OR reason IS NULL) AS lines_before_stop,
       first_bad_line_id, reason
FROM (SELECT DISTINCT feed_file FROM credit_feed) f
LEFT JOIN feed_lines USING (feed_file)
LEFT JOIN stops USING (feed_file)
GROUP BY ALL

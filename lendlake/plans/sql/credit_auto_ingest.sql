SELECT * EXCLUDE (line_id, feed_file, record)
         REPLACE (regexp_replace(json_normalize(customer_json), '(\d)\.0([,}])', '\1\2', 'g') AS customer_json),
       customer_json ->> '$.address.city' AS customer_city
FROM feed_lines
WHERE line_id NOT IN (SELECT line_id FROM feed_violations WHERE violation NOT IN ('missing_key', 'null_value'))

SELECT * EXCLUDE (line_id)
         REPLACE (regexp_replace(json_normalize(customer_json), '(\d)\.0([,}])', '\1\2', 'g') AS customer_json),
       customer_json ->> '$.address.city' AS customer_city
FROM strict_lines

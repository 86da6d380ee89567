SELECT * REPLACE (regexp_replace(json_normalize(customer_json), '(\d)\.0([,}])', '\1\2', 'g') AS customer_json),
       customer_json ->> '$.address.city' AS customer_city
FROM (
    SELECT * REPLACE (CASE WHEN json_valid(customer_json) THEN nullif(customer_json, 'null') END AS customer_json)
    FROM credit_records)

SELECT request_id,
       (SELECT count(*) FROM typed_staging s WHERE s.card_number = r.card_number) AS staging_rows,
       (SELECT count(*) FROM feed_lines WHERE lower(trim(customer_json ->> '$.email', ' ')) = r.email) AS feed_lines,
       (SELECT count(*)
        FROM query_log
        WHERE length(r.card_number) BETWEEN 13 AND 19
          AND list_contains(regexp_extract_all(query_text, '[0-9]+'), r.card_number)) AS logged_statements
FROM distinct_requests r
WHERE request_type = 'ERASURE'

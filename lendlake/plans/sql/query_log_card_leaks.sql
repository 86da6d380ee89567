WITH pieces AS (
    SELECT query_id, role_name, start_time, unnest(runs) AS piece, generate_subscripts(runs, 1) AS n
    FROM (SELECT *, regexp_extract_all(query_text, '[0-9]+|[^0-9]+') AS runs FROM query_log)),
judged AS (
    SELECT *, regexp_full_match(piece, '[0-9]{13,19}')
              AND EXISTS (SELECT 1 FROM card_transactions WHERE card_number = piece) AS leaks
    FROM pieces)
SELECT query_id, role_name, start_time, count(DISTINCT piece) FILTER (leaks) AS leaked_cards,
       string_agg(if(leaks, '****MASKED****', piece), '' ORDER BY n) AS redacted_text
FROM judged
GROUP BY query_id, role_name, start_time
HAVING bool_or(leaks)

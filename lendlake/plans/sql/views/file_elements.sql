-- The elements of the files that are arrays. The pattern cuts them out as written, to a depth of four.
SELECT file_name AS source_file, modified_at, file_row, raw_json,
       EXISTS (SELECT 1 FROM json_tree(raw_json) GROUP BY parent, key HAVING count(*) > 1) AS repeats_key
FROM (
    SELECT file_name, modified_at, generate_subscripts(texts, 1)::BIGINT AS file_row, unnest(texts) AS raw_json
    FROM (
        SELECT file_name, modified_at, regexp_extract_all(
            regexp_extract(file_text, '(?s)\[(.*)\]', 1),
            replace(replace(replace(replace('S|<(?:P|<(?:P|<(?:P|<(?:P)*>)*>)*>)*>|[^\s,]+',
                'P', 'S|[^"\[\]{}]'), 'S', '"(?:[^"\\]|\\.)*"'), '<', '[\[{]'), '>', '[\]}]')) AS texts
        FROM card_files
        WHERE CASE WHEN json_valid(file_text) THEN json_type(file_text) END = 'ARRAY'))

WITH RECURSIVE nodes(json_path, value, ingested_at) AS (
    SELECT '$', CASE WHEN json_valid(raw_json) THEN raw_json::JSON END, ingested_at FROM card_staging
    UNION ALL
    SELECT json_path || '.' || member.key, coalesce(member.value, 'null'::JSON), ingested_at
    FROM nodes, json_each(nodes.value) member
    WHERE json_type(nodes.value) = 'OBJECT')
SELECT json_path,
       CASE WHEN value IS NULL THEN 'unreadable'
            WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
            ELSE 'number' END AS json_kind,
       count(*) AS records, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM nodes
GROUP BY ALL

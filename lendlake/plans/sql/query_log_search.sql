SELECT q.query_text, q.total_elapsed_time, q.execution_status
FROM query_log q
WHERE regexp_matches(query_text, 'COPY INTO CC.TRANS.STAGING|MERGE INTO CC.TRANS.ALL', 'is')
QUALIFY row_number() OVER (ORDER BY start_time DESC, query_id DESC) <= 20

SELECT task_name, timezone('UTC', scheduled_time)::DATE AS run_date, count(*) AS runs,
       count(*) FILTER (run_state = 'FAILED') AS failed_runs, count(*) FILTER (run_state = 'SKIPPED') AS skipped_runs,
       sum(execution_time)::BIGINT AS total_exec_ms, max(execution_time) AS max_exec_ms,
       sum((SELECT count(*) FROM query_log q WHERE q.run_id = r.run_id))::BIGINT AS statements,
       sum((SELECT sum(total_elapsed_time) FROM query_log q WHERE q.run_id = r.run_id))::BIGINT AS statement_ms
FROM task_runs r
GROUP BY 1, 2

SELECT task_name, sum(execution_time)::BIGINT AS total_exec_ms, count(run_id) AS runs
FROM task_runs
GROUP BY ALL
HAVING task_name IN ('GENERATE_TASK', 'PROCESS_FILES_TASK', 'REFINE_TASK')

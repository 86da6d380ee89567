WITH RECURSIVE chains(root_run_id, root_task, run_id, run_state, own_ms, depth, path_ms) AS (
    SELECT run_id, task_name, run_id, run_state, coalesce(execution_time, 0), 0, coalesce(execution_time, 0)
    FROM task_runs
    WHERE parent_run_id IS NULL OR parent_run_id NOT IN (SELECT run_id FROM task_runs)
    UNION ALL
    SELECT root_run_id, root_task, r.run_id, r.run_state, coalesce(execution_time, 0), depth + 1,
           path_ms + coalesce(execution_time, 0)
    FROM chains c JOIN task_runs r ON r.parent_run_id = c.run_id)
SELECT root_run_id, root_task, count(*) AS runs, count(*) FILTER (run_state = 'FAILED') AS failed_runs,
       max(depth) AS max_depth, sum(own_ms)::BIGINT AS total_exec_ms, max(path_ms) AS critical_path_ms
FROM chains
GROUP BY ALL

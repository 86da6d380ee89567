WITH numbered AS (
    SELECT *, lead(scheduled_time) OVER w AS next_time, row_number() OVER w AS n,
           row_number() OVER (PARTITION BY task_name, run_state ORDER BY scheduled_time, run_id) AS n_in_state
    FROM task_runs
    WHERE run_state IN ('SUCCEEDED', 'FAILED')
    WINDOW w AS (PARTITION BY task_name ORDER BY scheduled_time, run_id))
SELECT first(run_id ORDER BY n) AS first_run_id, task_name, count(*) AS failed_runs,
       min(scheduled_time) AS first_failed_at, max(scheduled_time) AS last_failed_at,
       last(next_time ORDER BY n) AS recovered_at
FROM numbered
WHERE run_state = 'FAILED'
GROUP BY task_name, n - n_in_state

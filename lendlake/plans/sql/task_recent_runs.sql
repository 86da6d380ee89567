SELECT scope, (row_number() OVER (PARTITION BY scope ORDER BY scheduled_time DESC, run_id DESC))::INT AS place, r.*
FROM task_runs r, LATERAL (VALUES
    ('all', 50, true), ('ingestion', 50, task_name IN ('GENERATE_TASK', 'PROCESS_FILES_TASK', 'REFINE_TASK')),
    ('refine', 20, task_name = 'REFINE_TASK')) lists(scope, places, belongs)
WHERE belongs
QUALIFY place <= places

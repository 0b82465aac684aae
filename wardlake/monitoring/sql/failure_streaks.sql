WITH ordered AS (
    SELECT *, lead(run_timestamp) OVER runs AS next_at,
        count(*) FILTER (pipeline_status = 'SUCCESS') OVER runs AS successes_so_far
    FROM (SELECT DISTINCT * FROM audit_log)
    WINDOW runs AS (PARTITION BY table_name ORDER BY run_timestamp, run_id)
)
SELECT table_name, first(run_id ORDER BY run_timestamp, run_id) AS first_run_id, min(run_timestamp) AS started_at,
    max(run_timestamp) AS last_failed_at, count(*) AS failed_runs,
    last(next_at ORDER BY run_timestamp, run_id) AS recovered_at
FROM ordered
WHERE pipeline_status <> 'SUCCESS'
GROUP BY table_name, successes_so_far

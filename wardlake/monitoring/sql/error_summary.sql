SELECT table_name, regexp_replace(string_split(error_message, chr(10))[1], '[0-9]+', '#', 'g') AS pattern,
    count(*) AS failures, min(run_timestamp) AS first_seen, max(run_timestamp) AS last_seen,
    last(run_id ORDER BY run_timestamp, run_id) AS last_run_id
FROM (SELECT DISTINCT * FROM audit_log)
WHERE pipeline_status <> 'SUCCESS'
GROUP BY ALL

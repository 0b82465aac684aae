SELECT *
FROM audit_log
WHERE run_id IN (
    SELECT run_id FROM audit_log WHERE pipeline_status <> 'SUCCESS' ORDER BY run_timestamp DESC, run_id DESC LIMIT 1
)
ORDER BY table_name

SELECT * FROM audit_log WHERE run_id IN (SELECT run_id FROM latest_run)

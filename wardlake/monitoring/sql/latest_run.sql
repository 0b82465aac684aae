SELECT run_id FROM audit_log ORDER BY run_timestamp DESC, run_id DESC LIMIT 1

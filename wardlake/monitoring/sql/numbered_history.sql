SELECT row_number() OVER (ORDER BY run_timestamp DESC, run_id DESC, table_name) AS position, *
FROM audit_log
ORDER BY position

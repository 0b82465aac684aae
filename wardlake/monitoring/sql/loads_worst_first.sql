SELECT run_id, table_name, data_quality_percentage, pipeline_status
FROM audit_log
ORDER BY data_quality_percentage, run_timestamp DESC, run_id DESC, table_name

SELECT source_file AS dataset, bronze_record_count, silver_record_count, rejected_record_count,
    duplicate_record_count, null_record_count, data_quality_percentage, pipeline_status
FROM latest_run_rows
ORDER BY table_name

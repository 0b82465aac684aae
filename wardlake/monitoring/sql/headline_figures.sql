SELECT count(DISTINCT source_file) AS files_received,
    sum(bronze_record_count)::BIGINT AS bronze_records,
    sum(silver_record_count)::BIGINT AS silver_valid,
    sum(rejected_record_count)::BIGINT AS records_removed,
    100 * sum(valid_record_count) / nullif(sum(landing_record_count), 0) AS dq_pct,
    max(run_timestamp) AS run_timestamp,
    if(bool_or(pipeline_status <> 'SUCCESS'), 'FAILED', 'HEALTHY') AS pipeline_status
FROM latest_run_rows

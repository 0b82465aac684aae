SELECT run_id, max(run_timestamp) AS run_timestamp, count(DISTINCT table_name) AS sources,
    count(*) FILTER (pipeline_status <> 'SUCCESS') AS failed_sources,
    count(*) FILTER (landing_record_count <> bronze_record_count OR rejected_record_count < 0) AS stale_sources,
    if(failed_sources > 0, 'FAILED', 'HEALTHY') AS status,
    100 * sum(valid_record_count) / nullif(sum(landing_record_count), 0) AS dq_pct
FROM (SELECT DISTINCT * FROM audit_log)
GROUP BY run_id

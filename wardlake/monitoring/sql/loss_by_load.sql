SELECT run_id, table_name, landing_record_count - silver_record_count AS lost_records,
    coalesce(100 * lost_records::DOUBLE / nullif(landing_record_count, 0), 0) AS lost_pct
FROM audit_log

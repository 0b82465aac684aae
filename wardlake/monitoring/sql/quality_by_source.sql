SELECT table_name, 100 * sum(valid_record_count) / nullif(sum(landing_record_count), 0) AS dq_pct
FROM audit_log
GROUP BY table_name

-- For an extract that holds the raw tables, the feeds and the log, but no marts.
SELECT * FROM table_row_count
UNION ALL SELECT 'landing_lines', count(*) FROM landing_lines
UNION ALL SELECT 'branch_lines', count(*) FROM branch_lines
UNION ALL SELECT 'doctor_shifts', count(*) FROM doctor_shifts
UNION ALL SELECT 'billing_changes', count(*) FROM billing_changes
UNION ALL SELECT 'coverage_changes', count(*) FROM coverage_changes
UNION ALL SELECT 'audit_log', count(*) FROM audit_log
UNION ALL SELECT gold_table, 0 FROM mart_totals

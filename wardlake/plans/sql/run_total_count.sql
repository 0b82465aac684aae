SELECT 'gold_run_totals' AS gold_table, count(DISTINCT run_id) AS row_count FROM audit_log

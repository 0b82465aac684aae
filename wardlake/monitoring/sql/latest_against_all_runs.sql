SELECT 'all runs' AS scope, * FROM audit_totals
UNION ALL
SELECT 'latest run', least(files_received, 1), coalesce(bronze_records, 0), coalesce(silver_valid, 0), run_timestamp
FROM headline_figures

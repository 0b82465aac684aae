SELECT 'Landing' AS stage, 'CSV Files' AS label, files_received::VARCHAR AS value FROM headline_figures
UNION ALL SELECT 'Bronze', 'Raw Ingestion', bronze_records::VARCHAR FROM headline_figures
UNION ALL SELECT 'Silver', 'Cleaned & Validated', silver_valid::VARCHAR FROM headline_figures
UNION ALL SELECT 'Silver', 'Records Removed', records_removed::VARCHAR FROM headline_figures
UNION ALL SELECT 'Gold', 'Business Ready Tables', '5'
UNION ALL SELECT 'Monitoring', 'Latest DQ %', (SELECT dq_pct FROM quality_text_by_run JOIN latest_run USING (run_id))
UNION ALL SELECT 'Monitoring', 'Latest Status', pipeline_status FROM headline_figures

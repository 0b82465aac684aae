WITH compared AS (
    SELECT run_id, table_name, run_timestamp, landing_record_count,
        quantile_disc(landing_record_count, 0.5) OVER previous AS baseline
    FROM (SELECT DISTINCT * FROM audit_log)
    WINDOW previous AS (PARTITION BY table_name ORDER BY run_timestamp, run_id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER previous = 7
)
SELECT *,
    CASE WHEN landing_record_count < 0.7 * baseline THEN 'drop'
        WHEN landing_record_count > 1.3 * baseline THEN 'spike' END
        AS finding
FROM compared
WHERE finding IS NOT NULL

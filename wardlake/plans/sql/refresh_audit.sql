WITH kept AS (
    SELECT table_name, list_transform(cell, lambda value: coalesce(trim(value, ' '), 'Unknown')) AS cell
    FROM (SELECT DISTINCT * FROM bronze_cells WHERE table_name <> 'appointments' OR trim(cell[2], ' ') <> '')
), grouped AS (
    SELECT table_name, count(*) AS gold_rows FROM kept WHERE table_name IN ('patients', 'doctors') GROUP BY ALL
    UNION ALL
    SELECT 'appointments', count(DISTINCT (try_cast(a.cell[4] AS DATE), a.cell[5], d.cell[5]))
    FROM kept a LEFT JOIN kept d ON d.table_name = 'doctors' AND d.cell[1] = a.cell[3]
    WHERE a.table_name = 'appointments'
    UNION ALL
    SELECT 'treatments', count(DISTINCT cell[5]) FROM kept WHERE table_name = 'treatments'
    UNION ALL
    SELECT 'billing', count(DISTINCT (try_cast(cell[5] AS DATE), cell[7], cell[8]))
    FROM kept WHERE table_name = 'billing'
), keyless AS (
    SELECT DISTINCT table_name, 'FAILED' AS status
    FROM bronze_cells
    WHERE table_name = 'appointments' AND coalesce(trim(cell[2], ' '), '') = ''
)
SELECT table_name, row_count AS landing_record_count, row_count AS bronze_record_count,
    coalesce(silver_rows, 0) AS silver_record_count, coalesce(gold_rows, 0) AS gold_record_count,
    duplicate_count AS duplicate_record_count, row_count - silver_record_count AS rejected_record_count,
    null_cells AS null_record_count, coalesce(100 * silver_rows / row_count, 0) AS data_quality_percentage,
    coalesce(status, 'SUCCESS') AS pipeline_status
FROM bronze_profile
LEFT JOIN (SELECT table_name, count(*) AS silver_rows FROM kept GROUP BY ALL) USING (table_name)
LEFT JOIN grouped USING (table_name)
LEFT JOIN keyless USING (table_name)

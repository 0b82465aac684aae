-- The documented columns of the five sources.
WITH described AS (
    SELECT 'patients' AS table_name, row_number() OVER () AS position, * FROM (DESCRIBE SELECT * FROM patients)
    UNION ALL SELECT 'doctors', row_number() OVER (), * FROM (DESCRIBE SELECT * FROM doctors)
    UNION ALL SELECT 'appointments', row_number() OVER (), * FROM (DESCRIBE SELECT * FROM appointments)
    UNION ALL SELECT 'treatments', row_number() OVER (), * FROM (DESCRIBE SELECT * FROM treatments)
    UNION ALL SELECT 'billing', row_number() OVER (), * FROM (DESCRIBE SELECT * FROM billing)
)
SELECT table_name, table_name || '.csv' AS source_file, position::INTEGER AS position, column_name,
    CASE column_type
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(column_type)
    END AS data_type
FROM described

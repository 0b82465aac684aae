SELECT table_name, column_name, cell[position] AS raw_value, count(*) AS row_count, min(cell[1]) AS example_id
FROM source_columns JOIN raw_rows USING (table_name)
WHERE column_name IN ('date_of_birth', 'treatment_date')
    AND raw_value IS NOT NULL AND raw_value NOT IN (SELECT text FROM text_dates)
GROUP BY table_name, column_name, raw_value

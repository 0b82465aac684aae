SELECT table_name, column_name, coalesce(trim(cell[position], ' '), 'Unknown') AS key_value, count(*) AS rows_estimate
FROM source_columns JOIN raw_rows USING (table_name)
WHERE column_name IN ('patient_id', 'doctor_id') AND position > 1
GROUP BY table_name, column_name, key_value
QUALIFY 100 * rows_estimate >= sum(rows_estimate) OVER (PARTITION BY table_name, column_name)

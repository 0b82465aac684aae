-- Each delivered record as a list of cells, each written as its column's inferred type would write it.
WITH cells AS (
    SELECT table_name, file_id, line_no, position, nullif(fields[position], '') AS value, inferred_type
    FROM landing_records JOIN source_columns USING (source_file) LEFT JOIN field_types USING (source_file, position)
)
SELECT table_name, list(
    CASE
        WHEN inferred_type IN ('int', 'bigint') THEN try_cast(value AS BIGINT)::VARCHAR
        WHEN inferred_type = 'double' THEN (try_cast(value AS DOUBLE) + 0)::VARCHAR
        WHEN inferred_type = 'timestamp' THEN try_cast(value AS TIMESTAMP)::VARCHAR
        ELSE value
    END
    ORDER BY position
) AS cell
FROM cells
GROUP BY table_name, file_id, line_no

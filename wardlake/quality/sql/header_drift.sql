WITH expected AS (
    SELECT source_file, list(column_name ORDER BY position) AS names FROM source_columns GROUP BY source_file
), positions AS (
    SELECT *, unnest(generate_series(1, greatest(len(names), len(fields))))::INTEGER AS position
    FROM split_lines JOIN expected USING (source_file)
    WHERE line_no = 1
)
SELECT file_id, position, source_file, names[position] AS expected_name,
    lower(trim(fields[position], ' ')) AS found_name,
    CASE WHEN expected_name IS NULL THEN 'added' WHEN found_name IS NULL THEN 'missing' ELSE 'renamed' END AS drift
FROM positions
WHERE expected_name IS DISTINCT FROM found_name

WITH first_headers AS (
    SELECT source_file, arg_min(fields, file_id) AS names FROM split_lines WHERE line_no = 1 GROUP BY source_file
)
SELECT source_file, position, column_name, coalesce(inferred_type, 'string') AS inferred_type,
    coalesce(filled_values, 0) AS filled_values
FROM (
    SELECT source_file, generate_subscripts(names, 1)::INTEGER AS position, unnest(names) AS column_name
    FROM first_headers
)
LEFT JOIN field_types USING (source_file, position)

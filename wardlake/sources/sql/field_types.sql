SELECT source_file, position, count(*) AS filled_values,
    CASE
        WHEN bool_and('int' IN fits) THEN 'int'
        WHEN bool_and('bigint' IN fits) THEN 'bigint'
        WHEN bool_and('double' IN fits) THEN 'double'
        WHEN bool_and('date' IN fits) THEN 'date'
        WHEN bool_and('date' IN fits OR 'timestamp_ntz' IN fits) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM landing_values
GROUP BY source_file, position

SELECT table_name, file_id, count(DISTINCT line_no) AS records,
    count(*) FILTER (fits IS NULL OR data_type NOT IN fits) AS null_cells
FROM landing_records
JOIN source_columns USING (source_file)
LEFT JOIN landing_values USING (source_file, file_id, line_no, position)
GROUP BY ALL

SELECT table_name, column_name, position, data_type, count(cell) AS row_count,
    count(cell) - count(cell[position]) AS null_count,
    count(*) FILTER (trim(cell[position], ' ') = '') AS blank_count,
    count(*) FILTER (trim(cell[position], ' ') NOT IN ('', cell[position])) AS padded_count
FROM source_columns LEFT JOIN raw_rows USING (table_name)
GROUP BY ALL

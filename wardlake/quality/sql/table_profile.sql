SELECT table_name, count(cell) AS row_count, count(cell) - count(DISTINCT cell) AS duplicate_count,
    coalesce(sum(len(cell) - list_count(cell)), 0)::BIGINT AS null_cells,
    count(cell) FILTER (table_name = 'appointments' AND coalesce(trim(cell[2], ' '), '') = '') AS missing_key_count
FROM (SELECT DISTINCT table_name FROM source_columns) LEFT JOIN raw_rows USING (table_name)
GROUP BY table_name

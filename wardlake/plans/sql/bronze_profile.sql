SELECT table_name, count(cell) AS row_count, count(cell) - count(DISTINCT cell) AS duplicate_count,
    coalesce(sum(len(cell) - list_count(cell)), 0)::BIGINT AS null_cells
FROM (SELECT DISTINCT table_name FROM source_columns) LEFT JOIN bronze_cells USING (table_name)
GROUP BY ALL

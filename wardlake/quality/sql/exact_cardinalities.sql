SELECT table_name, column_name, count(cell[position]) AS filled_rows, count(DISTINCT cell[position]) AS distinct_values
FROM source_columns LEFT JOIN raw_rows USING (table_name)
GROUP BY ALL

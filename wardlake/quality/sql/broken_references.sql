WITH parents AS (
    SELECT DISTINCT column_name, trim(cell[1], ' ') AS value, true AS found
    FROM source_columns JOIN raw_rows USING (table_name)
    WHERE position = 1
), children AS (
    SELECT table_name, column_name, cell, trim(cell[position], ' ') AS value
    FROM source_columns LEFT JOIN raw_rows USING (table_name)
    WHERE position > 1 AND column_name IN (SELECT column_name FROM source_columns WHERE position = 1)
)
SELECT table_name AS child_table, column_name AS key_column, count(cell) AS child_rows,
    count(cell) FILTER (coalesce(value, '') = '') AS missing_rows,
    count(*) FILTER (value <> '' AND found IS NULL) AS orphan_rows,
    count(DISTINCT value) FILTER (value <> '' AND found IS NULL) AS orphan_keys,
    count(*) FILTER (value <> '' AND found) AS matched_rows
FROM children LEFT JOIN parents USING (column_name, value)
GROUP BY ALL

WITH kept AS (
    SELECT row_number() OVER () AS row_no, *
    FROM (SELECT DISTINCT * FROM raw_rows WHERE table_name <> 'appointments' OR trim(cell[2], ' ') <> '')
), cells AS (
    SELECT table_name, coalesce(trim(cell[1], ' '), 'Unknown') AS record_id, row_no, position, column_name,
        coalesce(
            trim(cell[position], ' '),
            CASE data_type WHEN 'string' THEN 'Unknown' WHEN 'int' THEN '0' WHEN 'decimal(18,2)' THEN '0.00' ELSE '' END
        ) AS value
    FROM kept JOIN source_columns USING (table_name)
), by_row AS (
    SELECT table_name, record_id, count(*) AS row_count, count(DISTINCT whole) AS versions
    FROM (SELECT table_name, record_id, row_no, list(value ORDER BY position) AS whole FROM cells GROUP BY ALL)
    GROUP BY ALL
), by_column AS (
    SELECT table_name, record_id,
        coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (variants > 1), '') AS differing_columns
    FROM (
        SELECT table_name, record_id, position, column_name, count(DISTINCT value) AS variants FROM cells GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT * FROM by_row JOIN by_column USING (table_name, record_id) WHERE row_count > 1

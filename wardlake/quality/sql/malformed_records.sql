WITH unfit AS (
    SELECT DISTINCT file_id, line_no, true AS has_bad_value
    FROM landing_values JOIN source_columns USING (source_file, position)
    WHERE data_type NOT IN fits
)
SELECT file_id, line_no, source_file,
    CASE
        WHEN width IS NULL THEN 'no_header'
        WHEN regexp_full_match(written[-1], '(?s)"([^"\\]|\\.)*\\?') THEN 'open_quote'
        WHEN len(fields) < width THEN 'too_few_fields'
        WHEN len(fields) > width THEN 'too_many_fields'
        WHEN has_bad_value THEN 'bad_value'
    END AS reason,
    line_text
FROM landing_records
LEFT JOIN (SELECT file_id, len(fields) AS width FROM split_lines WHERE line_no = 1) USING (file_id)
LEFT JOIN unfit USING (file_id, line_no)
WHERE source_file IN (SELECT source_file FROM source_columns) AND reason IS NOT NULL

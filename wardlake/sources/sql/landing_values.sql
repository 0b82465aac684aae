-- Every non-empty field of every record, with the types that it fits.
SELECT source_file, file_id, line_no, position, value, list_distinct([
    'string',
    if(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS INTEGER) IS NOT NULL, 'int', NULL),
    if(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL, 'bigint', NULL),
    if(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), 'double', NULL),
    if(
        regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)') AND try_cast(value AS DECIMAL(18, 2)) IS NOT NULL,
        'decimal(18,2)',
        NULL
    ),
    if(regexp_full_match(value, '\d{4}-\d\d-\d\d') AND year(try_cast(value AS DATE)) > 0, 'date', NULL),
    if(
        regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND year(try_cast(value AS TIMESTAMP)) > 0,
        'timestamp_ntz',
        NULL
    )
]) AS fits
FROM (
    SELECT source_file, file_id, line_no, generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS value
    FROM landing_records
)
WHERE value <> ''

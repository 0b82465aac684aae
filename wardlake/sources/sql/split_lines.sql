-- Every archived line with its fields, both as written and without their quoting.
SELECT *,
    regexp_extract_all(
        ',' || if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
        '(?s),((?:"(?:[^"\\]|\\.?)*"?)?[^,]*)',
        1
    ) AS written,
    list_transform(written, lambda field: if(
        field ^@ '"',
        regexp_replace(regexp_replace(field, '(?s)^"((?:[^"\\]|\\.?)*)"?', '\1'), '\\(["\\])', '\1', 'g'),
        field
    )) AS fields
FROM landing_lines

SELECT source_file, count(DISTINCT file_id) AS files,
    count(DISTINCT file_id) - count(DISTINCT file_id) FILTER (line_no > 1 AND trim(line_text, ' ') <> '')
        AS empty_files,
    count(*) FILTER (line_no > 1 AND trim(line_text, ' ') <> '') AS record_count,
    count(*) FILTER (line_no > 1 AND trim(line_text, ' ') = '') AS blank_lines,
    max(delivered_at) AS last_delivered_at
FROM landing_lines
GROUP BY source_file

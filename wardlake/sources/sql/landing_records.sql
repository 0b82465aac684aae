SELECT * FROM split_lines WHERE line_no > 1 AND trim(line_text, ' ') <> ''

SELECT * FROM parsed_lines

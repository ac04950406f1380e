SELECT file_name, line_no, reason, line_text FROM judged_lines WHERE reason IS NOT NULL

-- uses: judged_lines
SELECT file_id, line_no, reason, line_text FROM judged_lines WHERE reason IS NOT NULL

-- The lines that a load skips.
-- uses: judged_lines
SELECT raw_table, file_path, line_text, reason, bad_column FROM judged_lines WHERE reason IS NOT NULL

-- The loaded and rejected lines of each file.
-- uses: landed_files, judged_lines
SELECT file_path, raw_table, count(line_text) - count(reason) AS loaded_rows, count(reason) AS rejected_rows
FROM landed_files LEFT JOIN judged_lines USING (file_path, raw_table)
GROUP BY ALL

-- Each line that a load reads, with its values by column name and the reason for rejecting it, if any.
-- uses: landed_files, landed_cells
WITH records AS (
    SELECT file_path, line_no, map_from_entries(list((column_name, value))) AS cell,
           arg_min(column_name, place) FILTER (NOT fits) AS bad_column
    FROM landed_cells GROUP BY ALL
)
SELECT raw_table, file_path, line_text, cell, bad_column,
       CASE WHEN cell IS NULL THEN 'malformed' WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
FROM landed_lines
JOIN landed_files USING (file_path)
LEFT JOIN records USING (file_path, line_no)
WHERE line_no <> 1 AND line_text <> ''

-- The loaded and rejected lines of each file. Inferred types hold every value, so only malformed lines are rejected.
-- uses: landed_fields
WITH header AS (
    SELECT DISTINCT file_path, split_part(file_path, '/', 1) AS raw_table, width FROM landed_fields WHERE line_no = 1
), loaded AS (
    SELECT DISTINCT file_path, line_no, true AS is_loaded
    FROM landed_fields JOIN header USING (file_path, width) WHERE line_no <> 1
)
SELECT file_path, split_part(file_path, '/', 1) AS raw_table, count(is_loaded) AS loaded_rows,
       count(*) FILTER (line_no <> 1 AND line_text <> '') - loaded_rows AS rejected_rows
FROM landed_lines LEFT JOIN loaded USING (file_path, line_no)
WHERE contains(file_path, '/') AND raw_table IN (SELECT raw_table FROM header)
GROUP BY file_path HAVING bool_or(line_no = 1)

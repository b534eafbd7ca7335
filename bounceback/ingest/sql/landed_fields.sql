-- Each field of each landed line that is neither empty nor has an open quote, trimmed and unquoted.
WITH split AS (
    SELECT file_path, line_no, regexp_extract_all(line_text || ',', '((?:[^,"]|"[^"]*")*),', 1) AS fields
    FROM landed_lines
    WHERE (line_text <> '' OR line_no = 1) AND regexp_full_match(line_text, '(?:[^"]|"[^"]*")*')
), trimmed AS (
    SELECT file_path, line_no, len(fields) AS width, generate_subscripts(fields, 1) AS place,
           trim(unnest(fields), ' ') AS field
    FROM split
)
SELECT file_path, line_no, width, place, if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS text,
       if(text IN ('', 'NULL', 'null', 'NA'), NULL, text) AS value
FROM trimmed

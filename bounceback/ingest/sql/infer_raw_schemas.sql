-- The narrowest type for each column of each file.
-- uses: landed_fields
SELECT h.file_path, h.place::INT AS column_position, lower(trim(h.text, ' ')) AS column_name,
       CASE WHEN bool_or(regexp_matches(v.value, '^[+-]?0[0-9]')) THEN 'string'
            WHEN bool_and(regexp_full_match(v.value, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(v.value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            ELSE 'string' END AS inferred_type,
       count(v.place) - count(v.value) AS null_values, count(v.value) AS filled_values
FROM (FROM landed_fields WHERE line_no = 1) h
LEFT JOIN (FROM landed_fields WHERE line_no <> 1) v USING (file_path, width, place)
GROUP BY ALL

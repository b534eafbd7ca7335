-- The files that a load reads: those with a header, in the folder of a raw table.
SELECT file_path, split_part(file_path, '/', 1) AS raw_table
FROM landed_lines
WHERE line_no = 1 AND regexp_matches(
    file_path, '^(beneficiary_(2008|2009|2010)|(inpatient|outpatient|carrier)_claims|prescription_drug_events)/')

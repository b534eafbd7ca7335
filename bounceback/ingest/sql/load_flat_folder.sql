-- What each file gives if its table is told by its name alone. The files' folders must agree with their names.
-- uses: raw_load
WITH patterns(place, file_pattern, raw_table) AS (
    VALUES (1, '*Beneficiary_2008*', 'beneficiary_2008'), (2, '*Beneficiary_2009*', 'beneficiary_2009'),
           (3, '*Beneficiary_2010*', 'beneficiary_2010'), (4, '*Inpatient*', 'inpatient_claims'),
           (5, '*Outpatient*', 'outpatient_claims'), (6, '*Carrier*A.csv', 'carrier_claims'),
           (7, '*Carrier*', 'carrier_claims'), (8, '*Drug*', 'prescription_drug_events')
), matched AS (
    SELECT file_path, file_name, arg_min(file_pattern, place) AS file_pattern, arg_min(raw_table, place) AS raw_table
    FROM (SELECT DISTINCT file_path, replace(file_path, '/', '-') AS file_name FROM landed_lines)
    LEFT JOIN patterns ON lower(file_name) GLOB lower(file_pattern)
    GROUP BY ALL
)
SELECT file_name, file_pattern, raw_table, coalesce(r.loaded_rows, 0) AS loaded_rows,
       coalesce(r.rejected_rows, 0) AS rejected_rows,
       if(raw_table IS NULL, NULL, coalesce(sum(r.loaded_rows) OVER (PARTITION BY raw_table), 0))::BIGINT AS table_rows
FROM matched LEFT JOIN raw_load r USING (file_path, raw_table)

-- The raw summary values outside their accepted sets.
-- uses: raw_summaries
SELECT calendar_year, column_name, bad_value, count(*) AS row_count
FROM (SELECT calendar_year, COLUMNS(* EXCLUDE (calendar_year, desynpuf_id, sp_state_code, bene_county_cd))::VARCHAR
      FROM raw_summaries)
UNPIVOT (bad_value FOR column_name IN (COLUMNS(* EXCLUDE (calendar_year))))
WHERE NOT CASE
    WHEN column_name = 'bene_race_cd' THEN bad_value IN ('1', '2', '3', '5')
    WHEN column_name = 'bene_esrd_ind' THEN bad_value IN ('0', 'Y')
    WHEN ends_with(column_name, '_dt') THEN try_strptime(regexp_extract(bad_value, '^\d{8}$'), '%Y%m%d') IS NOT NULL
    WHEN contains(column_name, '_cvr') THEN try_cast(bad_value AS INT) BETWEEN 0 AND 12
    ELSE bad_value IN ('1', '2') END
GROUP BY ALL

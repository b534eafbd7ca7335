-- The raw hospital claims with their yyyyMMdd integers as dates, which are null unless they name a real day.
SELECT COLUMNS(lambda c: NOT ends_with(c, '_dt')),
       try_strptime(regexp_extract(COLUMNS('.*_dt$')::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS "\0"
FROM inpatient_claims

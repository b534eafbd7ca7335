-- Every diagnosis on a hospital, outpatient or physician claim, with the claim's service day.
SELECT desynpuf_id, clm_id, is_inpatient, code,
       try_strptime(regexp_extract(ymd::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS day
FROM (
    SELECT desynpuf_id, clm_id, true, clm_admsn_dt, unnest([*COLUMNS('^icd9_dgns')]) FROM inpatient_claims
    UNION ALL SELECT desynpuf_id, clm_id, false, clm_from_dt, unnest([*COLUMNS('^icd9_dgns')]) FROM outpatient_claims
    UNION ALL SELECT desynpuf_id, clm_id, false, clm_from_dt, unnest([*COLUMNS('^icd9_dgns')]) FROM carrier_claims
) diagnoses(desynpuf_id, clm_id, is_inpatient, ymd, code)
WHERE code IS NOT NULL

-- The first of each set of equal deliveries.
SELECT desynpuf_id, clm_id, segment, clm_admsn_dt, nch_bene_dschrg_dt, clm_drg_cd, clm_pmt_amt, loaded_at
FROM (SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at FROM inpatient_claims GROUP BY ALL)
WHERE desynpuf_id IS NOT NULL AND clm_id IS NOT NULL

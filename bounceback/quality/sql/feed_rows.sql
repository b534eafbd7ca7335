-- The rows of all four claim feeds with their person, service day, amount and load time.
SELECT raw_table, claim_type, desynpuf_id AS beneficiary_id, amount, loaded_at,
       try_strptime(regexp_extract(ymd::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS day
FROM (
    SELECT 'inpatient_claims', 'inpatient', desynpuf_id, clm_from_dt, clm_pmt_amt, loaded_at FROM inpatient_claims
    UNION ALL
    SELECT 'outpatient_claims', 'outpatient', desynpuf_id, clm_from_dt, clm_pmt_amt, loaded_at FROM outpatient_claims
    UNION ALL
    SELECT 'carrier_claims', 'carrier', desynpuf_id, clm_from_dt, clm_pmt_amt, loaded_at FROM carrier_claims
    UNION ALL
    SELECT 'prescription_drug_events', 'drug', desynpuf_id, srvc_dt, tot_rx_cst_amt, loaded_at
    FROM prescription_drug_events
) feeds(raw_table, claim_type, desynpuf_id, ymd, amount, loaded_at)

-- The hospital claim segments that have both ids, with the time of their load.
-- uses: dated_inpatient_claims
SELECT -- The business name of each raw column.
       desynpuf_id AS beneficiary_id, clm_id AS claim_id, segment, clm_from_dt AS claim_from_date,
       clm_thru_dt AS claim_thru_date, clm_admsn_dt AS admission_date, nch_bene_dschrg_dt AS discharge_date,
       prvdr_num AS provider_id, at_physn_npi AS attending_physician_npi, op_physn_npi AS operating_physician_npi,
       clm_pmt_amt AS claim_payment_amount, nch_prmry_pyr_clm_pd_amt AS primary_payer_paid,
       clm_pass_thru_per_diem_amt AS pass_thru_per_diem, nch_bene_ip_ddctbl_amt AS beneficiary_deductible,
       nch_bene_pta_coinsrnc_lblty_am AS beneficiary_coinsurance,
       nch_bene_blood_ddctbl_lblty_am AS beneficiary_blood_deductible, clm_utlztn_day_cnt AS length_of_stay_days,
       admtng_icd9_dgns_cd AS admitting_diagnosis_cd, clm_drg_cd AS drg_cd,
       COLUMNS('^icd9_dgns_cd_(\d+)') AS "dx_\1", COLUMNS('^icd9_prcdr_cd_(\d+)') AS "proc_\1", loaded_at
FROM dated_inpatient_claims
WHERE beneficiary_id IS NOT NULL AND claim_id IS NOT NULL

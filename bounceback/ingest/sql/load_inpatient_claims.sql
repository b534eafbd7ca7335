-- The rows of the hospital claim files.
-- uses: judged_lines
SELECT unnest(json_transform(to_json(cell), '{
    "desynpuf_id": "TEXT", "clm_id": "TEXT", "segment": "INT", "clm_from_dt": "INT", "clm_thru_dt": "INT",
    "prvdr_num": "TEXT", "clm_pmt_amt": "DECIMAL(18,2)", "nch_prmry_pyr_clm_pd_amt": "DECIMAL(18,2)",
    "at_physn_npi": "TEXT", "op_physn_npi": "TEXT", "clm_admsn_dt": "INT", "admtng_icd9_dgns_cd": "TEXT",
    "clm_pass_thru_per_diem_amt": "DECIMAL(18,2)", "nch_bene_ip_ddctbl_amt": "DECIMAL(18,2)",
    "nch_bene_pta_coinsrnc_lblty_am": "DECIMAL(18,2)", "nch_bene_blood_ddctbl_lblty_am": "DECIMAL(18,2)",
    "clm_utlztn_day_cnt": "INT", "nch_bene_dschrg_dt": "INT", "clm_drg_cd": "TEXT",
    "icd9_dgns_cd_1": "TEXT", "icd9_dgns_cd_2": "TEXT", "icd9_dgns_cd_3": "TEXT", "icd9_dgns_cd_4": "TEXT",
    "icd9_dgns_cd_5": "TEXT", "icd9_dgns_cd_6": "TEXT", "icd9_dgns_cd_7": "TEXT", "icd9_dgns_cd_8": "TEXT",
    "icd9_dgns_cd_9": "TEXT", "icd9_dgns_cd_10": "TEXT", "icd9_prcdr_cd_1": "TEXT", "icd9_prcdr_cd_2": "TEXT",
    "icd9_prcdr_cd_3": "TEXT", "icd9_prcdr_cd_4": "TEXT", "icd9_prcdr_cd_5": "TEXT", "icd9_prcdr_cd_6": "TEXT"}'))
FROM judged_lines
WHERE raw_table = 'inpatient_claims' AND reason IS NULL

-- The rows of the physician claim files.
-- uses: judged_lines
SELECT file_path, unnest(json_transform(to_json(cell), '{
    "desynpuf_id": "TEXT", "clm_id": "TEXT", "clm_from_dt": "INT", "clm_thru_dt": "INT",
    "clm_pmt_amt": "DECIMAL(18,2)", "prf_physn_npi": "TEXT", "icd9_dgns_cd_1": "TEXT", "icd9_dgns_cd_2": "TEXT",
    "icd9_dgns_cd_3": "TEXT", "icd9_dgns_cd_4": "TEXT", "hcpcs_cd": "TEXT"}'))
FROM judged_lines
WHERE raw_table = 'carrier_claims' AND reason IS NULL

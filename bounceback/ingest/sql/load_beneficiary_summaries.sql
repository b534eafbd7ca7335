-- The rows of the member summary files.
-- uses: judged_lines
SELECT raw_table, unnest(json_transform(to_json(cell), '{
    "desynpuf_id": "TEXT", "bene_birth_dt": "INT", "bene_death_dt": "INT", "bene_sex_ident_cd": "TEXT",
    "bene_race_cd": "TEXT", "bene_esrd_ind": "TEXT", "sp_state_code": "TEXT", "bene_county_cd": "TEXT",
    "bene_hi_cvrage_tot_mons": "INT", "bene_smi_cvrage_tot_mons": "INT", "bene_hmo_cvrage_tot_mons": "INT",
    "plan_cvrg_mos_num": "INT", "sp_alzhdmta": "INT", "sp_chf": "INT", "sp_chrnkidn": "INT", "sp_cncr": "INT",
    "sp_copd": "INT", "sp_depressn": "INT", "sp_diabetes": "INT", "sp_ischmcht": "INT", "sp_osteoprs": "INT",
    "sp_ra_oa": "INT", "sp_strketia": "INT"}'))
FROM judged_lines
WHERE starts_with(raw_table, 'beneficiary_') AND reason IS NULL

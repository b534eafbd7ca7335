-- Every member summary under business names.
-- uses: raw_summaries
WITH typed AS (
    SELECT COLUMNS(lambda c: NOT starts_with(c, 'sp_') AND NOT ends_with(c, '_dt')), sp_state_code,
           try_strptime(regexp_extract(COLUMNS('.*_dt$')::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS "\0",
           (COLUMNS(lambda c: starts_with(c, 'sp_') AND c <> 'sp_state_code') = 1) IS TRUE AS "\0"
    FROM raw_summaries
)
SELECT desynpuf_id AS beneficiary_id, calendar_year, bene_birth_dt AS birth_date, bene_death_dt AS death_date,
       MAP {'1': 'M', '2': 'F'}[bene_sex_ident_cd] AS sex,
       -- The business name of each raw column.
       bene_race_cd AS race_cd, bene_esrd_ind AS esrd_ind, sp_state_code AS state_cd, bene_county_cd AS county_cd,
       bene_hi_cvrage_tot_mons AS part_a_months, bene_smi_cvrage_tot_mons AS part_b_months,
       bene_hmo_cvrage_tot_mons AS hmo_months, plan_cvrg_mos_num AS part_d_months,
       sp_alzhdmta AS has_alzheimers, sp_chf AS has_chf, sp_chrnkidn AS has_ckd, sp_cncr AS has_cancer,
       sp_copd AS has_copd, sp_depressn AS has_depression, sp_diabetes AS has_diabetes,
       sp_ischmcht AS has_ischemic_heart, sp_osteoprs AS has_osteoporosis, sp_ra_oa AS has_ra_oa,
       sp_strketia AS has_stroke_tia
FROM typed

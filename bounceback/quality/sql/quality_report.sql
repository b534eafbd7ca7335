-- The failures of each declared check.
-- uses: duplicate_keys
SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_beneficiaries', 'not_null', 'beneficiary_id',
     (SELECT count(*) FROM stg_beneficiaries WHERE beneficiary_id IS NULL)),
    ('stg_beneficiaries', 'not_null', 'calendar_year',
     (SELECT count(*) FROM stg_beneficiaries WHERE calendar_year IS NULL)),
    ('stg_beneficiaries', 'accepted_values', 'calendar_year',
     (SELECT count(DISTINCT calendar_year) FROM stg_beneficiaries WHERE calendar_year NOT IN (2008, 2009, 2010))),
    ('stg_beneficiaries', 'accepted_values', 'sex',
     (SELECT count(DISTINCT sex) FROM stg_beneficiaries WHERE sex NOT IN ('M', 'F'))),
    ('stg_beneficiaries', 'unique_combination', 'beneficiary_id,calendar_year',
     (SELECT count(*) FROM duplicate_keys WHERE model = 'stg_beneficiaries')),
    ('stg_inpatient_claims', 'not_null', 'claim_id',
     (SELECT count(*) FROM stg_inpatient_claims WHERE claim_id IS NULL)),
    ('stg_inpatient_claims', 'not_null', 'beneficiary_id',
     (SELECT count(*) FROM stg_inpatient_claims WHERE beneficiary_id IS NULL)),
    ('stg_inpatient_claims', 'not_null', 'admission_date',
     (SELECT count(*) FROM stg_inpatient_claims WHERE admission_date IS NULL)),
    ('stg_inpatient_claims', 'unique_combination', 'claim_id,segment',
     (SELECT count(*) FROM duplicate_keys WHERE model = 'stg_inpatient_claims')),
    ('dim_beneficiary', 'unique', 'beneficiary_id',
     (SELECT count(*) FROM duplicate_keys WHERE model = 'dim_beneficiary')),
    ('dim_beneficiary', 'not_null', 'beneficiary_id',
     (SELECT count(*) FROM dim_beneficiary WHERE beneficiary_id IS NULL)),
    ('dim_beneficiary', 'accepted_values', 'sex',
     (SELECT count(DISTINCT sex) FROM dim_beneficiary WHERE sex NOT IN ('M', 'F'))),
    ('fct_admission', 'unique', 'claim_id', (SELECT count(*) FROM duplicate_keys WHERE model = 'fct_admission')),
    ('fct_admission', 'not_null', 'claim_id', (SELECT count(*) FROM fct_admission WHERE claim_id IS NULL)),
    ('fct_admission', 'not_null', 'beneficiary_id', (SELECT count(*) FROM fct_admission WHERE beneficiary_id IS NULL)),
    ('fct_admission', 'not_null', 'admission_date', (SELECT count(*) FROM fct_admission WHERE admission_date IS NULL)),
    ('fct_readmission_30d', 'unique', 'index_claim_id',
     (SELECT count(*) FROM duplicate_keys WHERE model = 'fct_readmission_30d')),
    ('fct_readmission_30d', 'not_null', 'index_claim_id',
     (SELECT count(*) FROM fct_readmission_30d WHERE index_claim_id IS NULL)),
    ('fct_readmission_30d', 'not_null', 'is_30d_readmit',
     (SELECT count(*) FROM fct_readmission_30d WHERE is_30d_readmit IS NULL)),
    ('fct_readmission_30d', 'accepted_range', 'days_to_readmit',
     (SELECT count(*) FROM fct_readmission_30d WHERE days_to_readmit < 0))
) checks(model, check_kind, column_names, failures)

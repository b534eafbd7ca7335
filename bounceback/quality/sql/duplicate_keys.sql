-- The key values that occur more than once in a model.
-- uses: stg_beneficiaries, stg_inpatient_claims, dim_beneficiary, fct_admission, fct_readmission_30d
SELECT model, key_1, key_2::VARCHAR AS key_2, count(*) AS row_count, count(DISTINCT person) AS beneficiaries
FROM (
    SELECT 'stg_beneficiaries', beneficiary_id, calendar_year, beneficiary_id FROM stg_beneficiaries
    UNION ALL SELECT 'stg_inpatient_claims', claim_id, segment, beneficiary_id FROM stg_inpatient_claims
    UNION ALL SELECT 'dim_beneficiary', beneficiary_id, NULL, beneficiary_id FROM dim_beneficiary
    UNION ALL SELECT 'fct_admission', claim_id, NULL, beneficiary_id FROM fct_admission
    UNION ALL SELECT 'fct_readmission_30d', index_claim_id, NULL, beneficiary_id FROM fct_readmission_30d
) keyed(model, key_1, key_2, person)
GROUP BY ALL
HAVING row_count > 1

-- Each readmission row for each tenant that serves the member's state.
-- uses: fct_readmission_30d, dim_beneficiary
SELECT DISTINCT tenant, beneficiary_id, index_claim_id, state_cd, index_admission_date, is_30d_readmit,
       is_transfer_or_overlap
FROM fct_readmission_30d JOIN dim_beneficiary USING (beneficiary_id) JOIN health_plans USING (state_cd)
WHERE tenant IS NOT NULL

-- The stays of people without a summary.
-- uses: fct_admission, stg_beneficiaries
SELECT beneficiary_id, claim_id, admission_date, total_claim_payment
FROM fct_admission ANTI JOIN stg_beneficiaries USING (beneficiary_id)

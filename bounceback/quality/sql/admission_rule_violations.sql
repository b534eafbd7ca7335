-- Each stay with each rule that it breaks.
-- uses: fct_readmission_30d
WITH broken(beneficiary_id, claim_id, rule_name) AS (
    SELECT beneficiary_id, claim_id, 'discharge_before_admission' FROM fct_admission
    WHERE discharge_date < admission_date
    UNION SELECT beneficiary_id, claim_id, 'negative_length_of_stay' FROM fct_admission WHERE length_of_stay_days < 0
    UNION SELECT beneficiary_id, claim_id, 'billed_period_reversed' FROM stg_inpatient_claims
    WHERE admission_date IS NOT NULL AND claim_thru_date < claim_from_date
    UNION SELECT beneficiary_id, index_claim_id, 'readmit_outside_window' FROM fct_readmission_30d
    WHERE is_30d_readmit AND coalesce(days_to_readmit, 0) NOT BETWEEN 1 AND 30
)
SELECT broken.*, admission_date, discharge_date, length_of_stay_days
FROM broken JOIN fct_admission USING (beneficiary_id, claim_id)

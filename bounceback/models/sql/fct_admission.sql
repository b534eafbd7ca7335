-- One stay per person and claim.
-- uses: stg_inpatient_claims
SELECT beneficiary_id, claim_id, min(c.admission_date) AS admission_date,
       max(COLUMNS('^(discharge_date|length_of_stay_days|drg_cd)$')),
       max(c.admitting_diagnosis_cd) AS admitting_diagnosis_cd, max(c.provider_id) AS provider_id,
       max(c.dx_1) AS primary_dx, sum(c.claim_payment_amount)::DECIMAL(28, 2) AS total_claim_payment,
       count(*) AS segment_count
FROM stg_inpatient_claims c
WHERE c.admission_date IS NOT NULL
GROUP BY ALL

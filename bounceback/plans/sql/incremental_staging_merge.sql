-- The winning delivery of each claim segment.
-- uses: staged_deliveries
SELECT claim_id, segment, beneficiary_id, admission_date, discharge_date, drg_cd, claim_payment_amount, loaded_at,
       count(*) OVER (PARTITION BY claim_id, segment) AS deliveries
FROM staged_deliveries
QUALIFY 1 = row_number() OVER (
    PARTITION BY claim_id, segment
    ORDER BY loaded_at DESC, claim_payment_amount DESC NULLS LAST, admission_date DESC NULLS LAST,
             discharge_date DESC NULLS LAST, drg_cd DESC NULLS LAST, beneficiary_id DESC)

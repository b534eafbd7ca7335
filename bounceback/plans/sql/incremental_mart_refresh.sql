-- The readmission rows that the claims loaded since December 2010 add or change.
-- uses: fct_readmission_30d
WITH stays AS (
    SELECT beneficiary_id, claim_id, min(admission_date) AS admitted, max(discharge_date) AS discharged,
           max(length_of_stay_days) AS days, max(drg_cd) AS drg, max(dx_1) AS dx
    FROM staged_deliveries WHERE admission_date IS NOT NULL AND loaded_at < TIMESTAMP '2010-12-01'
    GROUP BY ALL
), earlier AS (
    SELECT *, lead(admitted) OVER history AS next_admitted, lead(claim_id) OVER history AS next_claim
    FROM stays WINDOW history AS (PARTITION BY beneficiary_id ORDER BY admitted, claim_id)
)
SELECT r.beneficiary_id, index_claim_id, if(claim_id IS NULL, 'insert', 'update') AS change_kind, readmit_claim_id,
       days_to_readmit, is_30d_readmit, is_transfer_or_overlap,
       if(claim_id IS NULL, NULL, (next_admitted - discharged BETWEEN 1 AND 30) IS TRUE) AS was_30d_readmit
FROM fct_readmission_30d r LEFT JOIN earlier e ON e.beneficiary_id = r.beneficiary_id AND claim_id = index_claim_id
WHERE (admitted, discharged, days, drg, dx, next_admitted, next_claim) IS DISTINCT FROM (
    index_admission_date, index_discharge_date, index_length_of_stay, index_drg_cd, index_primary_dx,
    readmit_admission_date, readmit_claim_id)

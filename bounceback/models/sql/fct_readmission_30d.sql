-- Each stay against the person's next one.
-- uses: stay_pairs
SELECT beneficiary_id, this.claim_id AS index_claim_id, this.admission_date AS index_admission_date,
       this.discharge_date AS index_discharge_date, this.length_of_stay_days AS index_length_of_stay,
       this.drg_cd AS index_drg_cd, this.primary_dx AS index_primary_dx,
       next.admission_date AS readmit_admission_date, next.claim_id AS readmit_claim_id,
       if(gap >= 1, gap, NULL) AS days_to_readmit, readmitted AS is_30d_readmit, transferred AS is_transfer_or_overlap
FROM stay_pairs

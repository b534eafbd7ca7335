-- Each stay's first other admission 1 to 30 days after its discharge.
-- uses: fct_readmission_30d
SELECT r.beneficiary_id, index_claim_id AS claim_id, count(later.claim_id) AS stays_in_window,
       first(later.claim_id ORDER BY later.admission_date, later.claim_id) AS first_claim_id,
       min(later.admission_date - index_discharge_date)::INT AS days_to_first, is_30d_readmit
FROM fct_readmission_30d r
LEFT JOIN fct_admission later
    ON later.beneficiary_id = r.beneficiary_id AND later.claim_id <> index_claim_id
   AND later.admission_date BETWEEN index_discharge_date + 1 AND index_discharge_date + 30
GROUP BY r.beneficiary_id, index_claim_id, is_30d_readmit

-- The stays with the time of their last segment's load.
-- uses: fct_admission
SELECT *
FROM fct_admission
JOIN (SELECT beneficiary_id, claim_id, max(loaded_at) AS last_loaded_at FROM staged_deliveries
      WHERE admission_date IS NOT NULL GROUP BY ALL) USING (beneficiary_id, claim_id)

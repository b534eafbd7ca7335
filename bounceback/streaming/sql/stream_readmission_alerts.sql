-- The readmitted stays, with the time from which both stays were known.
-- uses: stay_pairs
WITH seen AS (
    SELECT beneficiary_id, claim_id, min(loaded_at) AS since FROM staged_deliveries
    WHERE admission_date IS NOT NULL GROUP BY ALL
)
SELECT p.beneficiary_id, this.claim_id AS index_claim_id, next.claim_id AS readmit_claim_id,
       this.discharge_date AS index_discharge_date, gap AS days_to_readmit, greatest(a.since, b.since) AS both_seen_at
FROM stay_pairs p
JOIN seen a ON a.beneficiary_id = p.beneficiary_id AND a.claim_id = this.claim_id
JOIN seen b ON b.beneficiary_id = p.beneficiary_id AND b.claim_id = next.claim_id
WHERE readmitted

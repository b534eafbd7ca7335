-- The longest runs of stays in which each is a readmission after the one before.
-- uses: stay_pairs
WITH links AS (
    SELECT *, this.place - row_number() OVER (PARTITION BY beneficiary_id ORDER BY this.place) AS chain
    FROM stay_pairs WHERE readmitted
)
SELECT beneficiary_id, arg_min(this.claim_id, this.place) AS first_claim_id,
       arg_max(next.claim_id, this.place) AS last_claim_id, min(this.admission_date) AS first_admission_date,
       max(next.admission_date) AS last_admission_date, count(*) + 1 AS stays,
       sum(coalesce(next.total_claim_payment, 0))::DECIMAL(28, 2) AS readmit_payment
FROM links GROUP BY beneficiary_id, chain

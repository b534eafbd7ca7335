-- Stays of one person at one hospital with the same dates, billed under several claim ids.
-- uses: fct_admission
SELECT beneficiary_id, provider_id, admission_date, discharge_date, count(*) AS claims, min(claim_id) AS first_claim_id,
       coalesce(sum(total_claim_payment), 0)::DECIMAL(28, 2) AS total_payment,
       coalesce(sum(total_claim_payment) - max(total_claim_payment), 0)::DECIMAL(28, 2) AS payment_in_doubt
FROM fct_admission
WHERE provider_id IS NOT NULL AND discharge_date IS NOT NULL
GROUP BY ALL
HAVING claims > 1

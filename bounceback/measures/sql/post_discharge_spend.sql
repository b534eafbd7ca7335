-- What each feed paid in the 30 days after each discharge.
-- uses: payments
SELECT s.beneficiary_id, s.claim_id,
       coalesce(sum(amount) FILTER (claim_type = 'inpatient'), 0)::DECIMAL(28, 2) AS inpatient_spend,
       coalesce(sum(amount) FILTER (claim_type = 'outpatient'), 0)::DECIMAL(28, 2) AS outpatient_spend,
       coalesce(sum(amount) FILTER (claim_type = 'carrier'), 0)::DECIMAL(28, 2) AS carrier_spend,
       coalesce(sum(amount) FILTER (claim_type = 'drug'), 0)::DECIMAL(28, 2) AS drug_spend,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spend
FROM fct_admission s
LEFT JOIN payments p
    ON p.beneficiary_id = s.beneficiary_id AND p.claim_id IS DISTINCT FROM s.claim_id
   AND day BETWEEN discharge_date + 1 AND discharge_date + 30
WHERE discharge_date IS NOT NULL
GROUP BY ALL

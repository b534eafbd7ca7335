-- What each feed paid for a person in a year.
-- uses: payments, stg_beneficiaries
SELECT beneficiary_id, calendar_year, bool_or(listed IS TRUE) AS has_summary, count(claim_id) AS stays,
       coalesce(sum(amount) FILTER (claim_type = 'inpatient'), 0)::DECIMAL(28, 2) AS inpatient_spend,
       coalesce(sum(amount) FILTER (claim_type = 'outpatient'), 0)::DECIMAL(28, 2) AS outpatient_spend,
       coalesce(sum(amount) FILTER (claim_type = 'carrier'), 0)::DECIMAL(28, 2) AS carrier_spend,
       coalesce(sum(amount) FILTER (claim_type = 'drug'), 0)::DECIMAL(28, 2) AS drug_spend,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_spend,
       total_spend::DOUBLE / max(part_a_months) FILTER (part_a_months BETWEEN 1 AND 12) AS spend_per_month
FROM (SELECT *, year(day)::INT AS calendar_year FROM payments)
FULL JOIN (SELECT DISTINCT beneficiary_id, calendar_year, part_a_months, true AS listed FROM stg_beneficiaries)
    USING (beneficiary_id, calendar_year)
GROUP BY beneficiary_id, calendar_year

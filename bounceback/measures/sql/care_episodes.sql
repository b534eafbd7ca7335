-- A person's stays, merged while they share a day.
-- uses: fct_admission
WITH spans AS (
    SELECT *, greatest(admission_date, discharge_date) AS last_day FROM fct_admission
), openings AS (
    SELECT DISTINCT beneficiary_id, admission_date AS episode_start FROM spans s
    WHERE NOT EXISTS (
        FROM spans earlier
        WHERE earlier.beneficiary_id = s.beneficiary_id
          AND earlier.admission_date < s.admission_date AND earlier.last_day >= s.admission_date)
)
SELECT s.beneficiary_id, episode_start, max(last_day) AS episode_end,
       first(claim_id ORDER BY admission_date, claim_id) AS first_claim_id, count(*) AS stays,
       count(DISTINCT provider_id) AS providers, sum(total_claim_payment)::DECIMAL(28, 2) AS total_payment
FROM spans s ASOF JOIN openings o ON o.beneficiary_id = s.beneficiary_id AND s.admission_date >= o.episode_start
GROUP BY ALL

-- Each stay with the person's hospital use in the year before.
-- uses: fct_admission
WITH days AS (
    SELECT d.beneficiary_id, d.admission_date,
           count(*) FILTER (d.admission_date - p.admission_date <= 365) AS prior_stays,
           sum(length_of_stay_days) FILTER (d.admission_date - p.admission_date <= 365) AS stayed,
           sum(total_claim_payment) FILTER (d.admission_date - p.admission_date <= 365) AS paid,
           min(d.admission_date - p.admission_date)::INT AS days_since_last_admission
    FROM (SELECT DISTINCT beneficiary_id, admission_date FROM fct_admission) d
    LEFT JOIN fct_admission p ON p.beneficiary_id = d.beneficiary_id AND p.admission_date < d.admission_date
    GROUP BY ALL
)
SELECT beneficiary_id, claim_id, admission_date, prior_stays, coalesce(stayed, 0)::BIGINT AS prior_days,
       coalesce(paid, 0)::DECIMAL(28, 2) AS prior_payment, days_since_last_admission
FROM fct_admission JOIN days USING (beneficiary_id, admission_date)

-- Unplanned readmissions of continuously enrolled adults by plan and age band.
-- uses: aged_admissions, unplanned_readmissions, plan_attribution, enrollment_periods, member_risk_scores
SELECT plan_id, age_band, count(*) AS admissions, count(*) FILTER (is_unplanned_readmit) AS unplanned_readmissions,
       100 * count(*) FILTER (is_unplanned_readmit) / admissions AS readmit_rate_pct, avg(risk_score) AS mean_risk_score
FROM aged_admissions e
JOIN unplanned_readmissions u USING (beneficiary_id, index_claim_id)
JOIN plan_attribution a ON a.beneficiary_id = e.beneficiary_id AND a.claim_id = e.index_claim_id
JOIN member_risk_scores r ON r.beneficiary_id = e.beneficiary_id AND r.calendar_year = year(index_admission_date)
SEMI JOIN enrollment_periods p
    ON p.beneficiary_id = e.beneficiary_id AND period_start <= index_discharge_date - 365
   AND coalesce(period_end, DATE 'infinity') >= index_discharge_date + 30
WHERE plan_id IS NOT NULL AND age >= 18
GROUP BY plan_id, age_band

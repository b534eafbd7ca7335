-- The plan in force on each stay's day of admission.
-- uses: fct_admission
SELECT beneficiary_id, claim_id, admission_date,
       first(enrollment_id ORDER BY start_date DESC, enrollment_id DESC) AS enrollment_id,
       first(plan_id ORDER BY start_date DESC, enrollment_id DESC) AS plan_id, count(start_date) AS covering_spans
FROM fct_admission
LEFT JOIN (FROM plan_enrollment SEMI JOIN health_plans USING (plan_id))
    ON desynpuf_id = beneficiary_id AND admission_date BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
GROUP BY beneficiary_id, claim_id, admission_date

-- Each plan's members on the first of a month, and their admissions in that month.
-- uses: fct_admission
WITH membership AS (
    SELECT desynpuf_id AS beneficiary_id, first_day::DATE AS month,
           first(plan_id ORDER BY start_date DESC, enrollment_id DESC) AS plan_id
    FROM plan_enrollment SEMI JOIN health_plans USING (plan_id)
    JOIN range(DATE '2008-01-01', DATE '2011-01-01', INTERVAL 1 MONTH) months(first_day)
        ON first_day::DATE BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    WHERE desynpuf_id IS NOT NULL
    GROUP BY ALL
)
SELECT plan_id, month, count(DISTINCT beneficiary_id) AS members, count(claim_id) AS admissions,
       12000 * admissions / members AS admissions_per_1000
FROM membership
LEFT JOIN (SELECT *, date_trunc('month', admission_date)::DATE AS month FROM fct_admission)
    USING (beneficiary_id, month)
GROUP BY plan_id, month

-- Every plan with the people for whom it is in force on the last day of 2010.
-- uses: dim_beneficiary
WITH in_force AS (
    SELECT desynpuf_id, first(plan_id ORDER BY start_date DESC, enrollment_id DESC) AS plan_id
    FROM plan_enrollment SEMI JOIN health_plans USING (plan_id)
    WHERE desynpuf_id IS NOT NULL AND DATE '2010-12-31' BETWEEN start_date AND coalesce(end_date, DATE 'infinity')
    GROUP BY desynpuf_id
)
SELECT p.*, count(desynpuf_id) AS members, count(beneficiary_id) AS members_with_summary,
       avg(age_at_2010) AS mean_age, avg(chronic_condition_count) AS mean_conditions
FROM health_plans p
LEFT JOIN in_force USING (plan_id)
LEFT JOIN dim_beneficiary ON beneficiary_id = desynpuf_id
GROUP BY ALL

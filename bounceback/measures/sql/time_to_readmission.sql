-- Kaplan-Meier curves of the time to the next admission, by disease burden.
-- uses: eligible_admissions, dim_beneficiary
WITH timed AS (
    SELECT ['0-1', '2-3', '4+'][least(chronic_condition_count // 2, 2) + 1] AS burden,
           least(death_date, DATE '2010-12-31') - index_discharge_date AS observed_for,
           (days_to_readmit <= observed_for) IS TRUE AS is_event, if(is_event, days_to_readmit, observed_for) AS days
    FROM eligible_admissions JOIN dim_beneficiary USING (beneficiary_id)
), daily AS (
    SELECT burden, day_no::INT AS day_no, count(*) AS at_risk,
           count(*) FILTER (is_event AND days = day_no) AS readmissions
    FROM timed JOIN range(1, 91) calendar(day_no) ON days >= day_no
    GROUP BY ALL
)
SELECT *, product(1 - readmissions / at_risk) OVER (PARTITION BY burden ORDER BY day_no) AS survival FROM daily

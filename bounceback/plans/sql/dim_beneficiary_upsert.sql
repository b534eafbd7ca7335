-- The member dimension with each person's first and latest year.
-- uses: dim_beneficiary
SELECT years.*, birth_date, death_date, age_at_2010, sex, state_cd, part_a_months, chronic_condition_count
FROM (SELECT beneficiary_id, max(calendar_year) AS source_year, min(calendar_year) AS first_year
      FROM stg_beneficiaries GROUP BY ALL) years
JOIN dim_beneficiary USING (beneficiary_id)

-- The rate for every subset of year, state, sex and race.
-- uses: eligible_admissions, dim_beneficiary
SELECT grouping(admission_year, state_cd, sex, race_cd)::INT AS rolled_up, admission_year, state_cd, sex, race_cd,
       count(DISTINCT beneficiary_id) AS members, count(*) AS admissions,
       count(*) FILTER (is_30d_readmit) AS readmissions, 100 * readmissions / admissions AS readmit_rate_pct
FROM (SELECT *, year(index_admission_date)::INT AS admission_year FROM eligible_admissions)
LEFT JOIN dim_beneficiary USING (beneficiary_id)
GROUP BY CUBE (admission_year, state_cd, sex, race_cd)
HAVING admissions > 0

-- The rate by year and by the member's hospital cover in that year.
-- uses: eligible_admissions, stg_beneficiaries
SELECT year(index_admission_date)::INT AS admission_year,
       CASE WHEN calendar_year IS NULL THEN 'no_summary' WHEN part_a_months = 12 THEN 'continuous'
            ELSE 'interrupted' END AS coverage,
       count(*) AS admissions, count(*) FILTER (is_30d_readmit) AS readmissions,
       100 * readmissions / admissions AS readmit_rate_pct
FROM eligible_admissions e
LEFT JOIN (SELECT DISTINCT * FROM stg_beneficiaries) s
    ON s.beneficiary_id = e.beneficiary_id AND calendar_year = year(index_admission_date)
GROUP BY admission_year, coverage

-- Every numeric cell of the three snapshots.
-- uses: headline_kpis, chronic_cohort_rates, monthly_trend
SELECT snapshot, row_no::INT AS row_no, row_label, upper(measure) AS measure, value
FROM (
    FROM (SELECT 'headline' AS snapshot, 1 AS row_no, NULL::VARCHAR AS row_label, * FROM headline_kpis)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (
        total_admissions, transfers, eligible, readmissions, readmit_rate_pct, avg_days_readmit))
    UNION ALL
    FROM (SELECT 'chronic', row_number() OVER (ORDER BY rate DESC NULLS FIRST, cohort), * FROM chronic_cohort_rates)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (admissions, rate))
    UNION ALL
    FROM (SELECT 'monthly', row_number() OVER (ORDER BY month), * REPLACE (month::VARCHAR AS month) FROM monthly_trend)
    UNPIVOT INCLUDE NULLS (value FOR measure IN (admissions, readmissions, readmit_rate_pct))
)

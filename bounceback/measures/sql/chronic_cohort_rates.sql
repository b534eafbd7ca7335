-- The readmission rate of each chronic-condition cohort.
-- uses: eligible_admissions, dim_beneficiary
WITH cohorts(cohort, flag) AS (
    VALUES ('CHF', 'has_chf'), ('COPD', 'has_copd'), ('Diabetes', 'has_diabetes'), ('CKD', 'has_ckd'),
           ('Ischemic Heart', 'has_ischemic_heart'), ('Stroke/TIA', 'has_stroke_tia')
), flagged AS (
    FROM (FROM eligible_admissions JOIN dim_beneficiary USING (beneficiary_id))
    UNPIVOT (is_set FOR flag IN (COLUMNS('^has_')))
)
SELECT cohort, sum(is_set::DOUBLE) AS admissions,
       100 * sum(is_30d_readmit::DOUBLE) FILTER (is_set) / admissions AS rate
FROM cohorts LEFT JOIN flagged USING (flag)
GROUP BY cohort
ORDER BY rate DESC NULLS FIRST, cohort

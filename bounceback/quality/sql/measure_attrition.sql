-- What remains at each step from raw rows to readmitted stays.
-- uses: eligible_admissions
SELECT *, lag(remaining) OVER (ORDER BY step_no) - remaining AS removed
FROM (VALUES
    (1, 'raw_rows', (SELECT count(*) FROM inpatient_claims)),
    (2, 'with_ids', (SELECT count(*) FROM stg_inpatient_claims)),
    (3, 'with_admission_date', (SELECT count(admission_date) FROM stg_inpatient_claims)),
    (4, 'stays', (SELECT count(*) FROM fct_admission)),
    (5, 'eligible', (SELECT count(*) FROM eligible_admissions)),
    (6, 'readmitted', (SELECT count(*) FROM eligible_admissions WHERE is_30d_readmit))
) steps(step_no, step_name, remaining)

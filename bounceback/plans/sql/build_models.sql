-- Each model's size and checks, and whether a check failed upstream of it.
-- uses: quality_report
SELECT model, if(starts_with(model, 'stg_'), 'staging', 'marts') AS layer,
       if(starts_with(model, 'stg_'), 'view', 'table') AS materialized, row_count, count(*)::INT AS checks,
       (count(*) FILTER (NOT passed))::INT AS failed_checks,
       list_has_any(upstream, (SELECT coalesce(list(model), []) FROM quality_report WHERE NOT passed)) AS blocked
FROM (VALUES
    ('stg_beneficiaries', [], (SELECT count(*) FROM stg_beneficiaries)),
    ('stg_inpatient_claims', [], (SELECT count(*) FROM stg_inpatient_claims)),
    ('dim_beneficiary', ['stg_beneficiaries'], (SELECT count(*) FROM dim_beneficiary)),
    ('fct_admission', ['stg_inpatient_claims'], (SELECT count(*) FROM fct_admission)),
    ('fct_readmission_30d', ['stg_inpatient_claims', 'fct_admission'], (SELECT count(*) FROM fct_readmission_30d))
) models(model, upstream, row_count)
JOIN quality_report USING (model)
GROUP BY model, upstream, row_count

-- The rate by age at admission.
-- uses: aged_admissions
SELECT age_band, count(*) AS admissions, count(*) FILTER (is_30d_readmit) AS readmissions,
       100 * readmissions / admissions AS readmit_rate_pct
FROM aged_admissions GROUP BY age_band

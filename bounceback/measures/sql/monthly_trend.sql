-- Eligible stays and their rate by month of admission.
-- uses: stay_pairs
SELECT date_trunc('month', this.admission_date)::DATE AS month, count(*)::DOUBLE AS admissions,
       sum(readmitted::DOUBLE) AS readmissions, 100 * readmissions / admissions AS readmit_rate_pct
FROM stay_pairs WHERE NOT transferred
GROUP BY month ORDER BY month

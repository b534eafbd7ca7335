-- The overall readmission rate and its counts.
-- uses: stay_pairs
SELECT count(*)::DOUBLE AS total_admissions, sum(transferred::DOUBLE) AS transfers,
       total_admissions - transfers AS eligible, sum(readmitted::DOUBLE) AS readmissions,
       100 * avg(readmitted::INT) FILTER (NOT transferred) AS readmit_rate_pct,
       avg(gap) FILTER (readmitted) AS avg_days_readmit
FROM stay_pairs

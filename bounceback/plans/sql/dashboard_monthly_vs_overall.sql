-- Each month's rate beside the overall rate.
-- uses: headline_kpis, monthly_trend
SELECT month, admissions::BIGINT AS admissions, readmit_rate_pct,
       (SELECT readmit_rate_pct FROM headline_kpis) AS overall_rate_pct
FROM monthly_trend

-- The monthly trend with whole-number counts.
-- uses: monthly_trend
SELECT month, admissions::BIGINT AS admissions, readmissions::BIGINT AS readmissions, readmit_rate_pct
FROM monthly_trend

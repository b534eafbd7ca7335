-- The monthly distributions of length of stay and payment against their bounds.
-- uses: fct_admission
WITH measured(admission_date, column_name, value, bound) AS (
    SELECT admission_date, 'length_of_stay_days', length_of_stay_days::DOUBLE, 30 FROM fct_admission
    UNION ALL SELECT admission_date, 'total_claim_payment', total_claim_payment::DOUBLE, 50000 FROM fct_admission
)
SELECT date_trunc('month', admission_date)::DATE AS month, column_name, count(*) AS stays,
       (count(*) - count(value)) / count(*) AS null_share, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value, min(value) AS min_value, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.99) AS p99, max(value) AS max_value,
       (null_share <= 0.005 AND p99 <= max(bound)) IS TRUE AS passed
FROM measured
GROUP BY month, column_name

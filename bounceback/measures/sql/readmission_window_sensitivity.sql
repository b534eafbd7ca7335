-- The rate for each length of window and each way of treating transfers.
-- uses: stay_pairs
SELECT window_days, transfer_rule,
       (SELECT count(*) FROM stay_pairs WHERE NOT transferred OR transfer_rule = 'counted') AS admissions,
       (SELECT count(*) FROM stay_pairs
        WHERE gap BETWEEN 1 AND window_days OR (transferred AND transfer_rule = 'counted')) AS readmissions,
       (SELECT 100 * avg(((gap <= window_days) IS TRUE)::INT) FROM stay_pairs
        WHERE NOT transferred OR transfer_rule = 'counted') AS readmit_rate_pct
FROM (SELECT window_days, unnest(['excluded', 'counted']) AS transfer_rule
      FROM unnest([7, 14, 30, 60, 90]) windows(window_days))

-- The age of each feed's last load.
-- uses: feed_rows
SELECT raw_table, max(loaded_at) AS last_loaded_at, count(loaded_at) AS last_load_rows,
       date_diff('microsecond', last_loaded_at, TIMESTAMP '2011-04-01') / 3600e6 AS age_hours,
       CASE WHEN age_hours <= 48 THEN 'pass' WHEN age_hours <= 168 THEN 'warn' ELSE 'error' END AS freshness
FROM unnest(['inpatient_claims', 'outpatient_claims', 'carrier_claims', 'prescription_drug_events']) feeds(raw_table)
LEFT JOIN (FROM feed_rows QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY raw_table)) USING (raw_table)
GROUP BY raw_table

-- The monthly figures from the claims loaded before July 2010, beside those from all claims.
-- uses: staged_deliveries
WITH stays AS (
    SELECT side, beneficiary_id, claim_id, min(admission_date) AS admitted, max(discharge_date) AS discharged
    FROM (SELECT *, unnest(['then', 'now']) AS side FROM staged_deliveries)
    WHERE admission_date IS NOT NULL AND (side = 'now' OR loaded_at < TIMESTAMP '2010-07-01')
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(admitted) OVER (PARTITION BY side, beneficiary_id ORDER BY admitted, claim_id) - discharged AS gap
    FROM stays
)
SELECT date_trunc('month', admitted)::DATE AS month,
       count(*) FILTER (side = 'then') AS admissions_then, count(*) FILTER (side = 'now') AS admissions_now,
       count(*) FILTER (side = 'then' AND gap <= 30) AS readmissions_then,
       count(*) FILTER (side = 'now' AND gap <= 30) AS readmissions_now,
       100 * readmissions_then / nullif(admissions_then, 0) AS rate_then,
       100 * readmissions_now / nullif(admissions_now, 0) AS rate_now,
       (admissions_then, readmissions_then) <> (admissions_now, readmissions_now) AS restated
FROM gaps WHERE gap IS NULL OR gap > 0
GROUP BY month

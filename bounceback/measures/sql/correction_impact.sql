-- The monthly figures from all deliveries, beside those from the winning delivery of each segment.
-- uses: staged_deliveries, incremental_staging_merge
WITH stays AS (
    SELECT side, beneficiary_id, claim_id, min(admission_date) AS admitted, max(discharge_date) AS discharged,
           sum(claim_payment_amount) AS paid
    FROM (SELECT *, 'delivered' AS side FROM staged_deliveries
          UNION ALL BY NAME
          SELECT *, 'corrected' AS side FROM incremental_staging_merge)
    WHERE admission_date IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, lead(admitted) OVER (PARTITION BY side, beneficiary_id ORDER BY admitted, claim_id) - discharged AS gap
    FROM stays
)
SELECT date_trunc('month', admitted)::DATE AS month,
       count(*) FILTER (side = 'delivered') AS stays_delivered, count(*) FILTER (side = 'corrected') AS stays_corrected,
       count(*) FILTER (side = 'delivered' AND gap BETWEEN 1 AND 30) AS readmissions_delivered,
       count(*) FILTER (side = 'corrected' AND gap BETWEEN 1 AND 30) AS readmissions_corrected,
       coalesce(sum(paid) FILTER (side = 'delivered'), 0)::DECIMAL(28, 2) AS payment_delivered,
       coalesce(sum(paid) FILTER (side = 'corrected'), 0)::DECIMAL(28, 2) AS payment_corrected
FROM gaps
GROUP BY month

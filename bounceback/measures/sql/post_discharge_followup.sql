-- The visits and the first drug fill in the 30 days after each eligible discharge.
-- uses: eligible_admissions, feed_rows
WITH near AS (
    SELECT e.*, (day - index_discharge_date)::INT AS days,
           claim_type IN ('outpatient', 'carrier') AND days >= 1 AS is_visit, claim_type = 'drug' AS is_fill
    FROM eligible_admissions e
    LEFT JOIN feed_rows f
        ON f.beneficiary_id = e.beneficiary_id AND day BETWEEN index_discharge_date AND index_discharge_date + 30
    WHERE index_discharge_date IS NOT NULL
)
SELECT beneficiary_id, index_claim_id, is_30d_readmit, (count(DISTINCT days) FILTER (is_visit))::INT AS visit_days,
       min(days) FILTER (is_visit) AS days_to_visit, min(days) FILTER (is_fill) AS days_to_fill,
       bool_or(is_visit AND (NOT is_30d_readmit OR days < days_to_readmit)) IS TRUE AS seen_before_return
FROM near GROUP BY ALL

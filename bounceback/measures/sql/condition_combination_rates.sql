-- The rate of every frequent set of chronic conditions.
-- uses: eligible_admissions, dim_beneficiary
WITH RECURSIVE held AS (
    SELECT beneficiary_id, flag[5:] AS condition
    FROM dim_beneficiary UNPIVOT (is_set FOR flag IN (COLUMNS('^has_'))) WHERE is_set
), combinations AS (
    SELECT beneficiary_id, condition AS conditions, condition AS last_added, 1 AS condition_count FROM held
    UNION ALL
    SELECT beneficiary_id, conditions || '+' || condition, condition, condition_count + 1
    FROM combinations JOIN held USING (beneficiary_id) WHERE condition > last_added
)
SELECT conditions, condition_count, count(DISTINCT beneficiary_id) AS members, count(*) AS admissions,
       count(*) FILTER (is_30d_readmit) AS readmissions, 100 * readmissions / admissions AS readmit_rate_pct
FROM eligible_admissions JOIN combinations USING (beneficiary_id)
GROUP BY conditions, condition_count
HAVING admissions >= (SELECT 0.005 * count(*) FROM eligible_admissions JOIN dim_beneficiary USING (beneficiary_id))

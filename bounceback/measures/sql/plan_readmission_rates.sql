-- The rate of every plan, and of the stays without one.
-- uses: eligible_admissions, plan_attribution
WITH attributed AS (
    SELECT e.beneficiary_id, is_30d_readmit, plan_id
    FROM eligible_admissions e
    JOIN plan_attribution a ON a.beneficiary_id = e.beneficiary_id AND claim_id = index_claim_id
)
SELECT plan_id, plan_name, plan_type, count(DISTINCT beneficiary_id) AS members, count(beneficiary_id) AS admissions,
       count(*) FILTER (is_30d_readmit) AS readmissions, 100 * readmissions / nullif(admissions, 0) AS readmit_rate_pct
FROM health_plans FULL JOIN attributed USING (plan_id)
GROUP BY plan_id, plan_name, plan_type

-- Each state's ten case groups with the costliest readmissions.
-- uses: stay_pairs, dim_beneficiary
WITH costs AS (
    SELECT state_cd, this.drg_cd, count(*) AS readmissions,
           sum(coalesce(next.total_claim_payment, 0))::DECIMAL(28, 2) AS readmit_payment
    FROM stay_pairs JOIN dim_beneficiary USING (beneficiary_id)
    WHERE readmitted AND this.drg_cd IS NOT NULL AND state_cd IS NOT NULL
    GROUP BY ALL
)
SELECT state_cd, row_number() OVER (PARTITION BY state_cd ORDER BY readmit_payment DESC, drg_cd)::INT AS cost_rank,
       drg_cd, readmissions, readmit_payment
FROM costs QUALIFY cost_rank <= 10

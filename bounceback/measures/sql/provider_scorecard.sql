-- Each hospital's readmissions against those expected from its case mix.
-- uses: stay_pairs, dim_beneficiary
WITH expectations AS (
    SELECT *, avg(readmitted::INT) OVER (
               PARTITION BY this.drg_cd, chronic_condition_count >= 2, chronic_condition_count >= 4) AS expected
    FROM stay_pairs LEFT JOIN dim_beneficiary USING (beneficiary_id) WHERE NOT transferred
)
SELECT this.provider_id, count(*) AS admissions, count(*) FILTER (readmitted) AS readmissions,
       count(*) FILTER (readmitted AND this.provider_id <> next.provider_id) AS returned_elsewhere,
       sum(expected) AS expected_readmissions, readmissions / nullif(expected_readmissions, 0) AS oe_ratio
FROM expectations GROUP BY this.provider_id

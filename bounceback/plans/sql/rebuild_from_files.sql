-- The dashboard's figures from the landed files alone.
-- uses: load_inpatient_claims, load_beneficiary_summaries
WITH dated(person, claim, admitted, discharged) AS (
    SELECT desynpuf_id, clm_id,
           try_strptime(regexp_extract(COLUMNS('admsn_dt|dschrg_dt')::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE
    FROM load_inpatient_claims
), gaps AS (
    SELECT lead(min(admitted)) OVER (PARTITION BY person ORDER BY min(admitted), claim) - max(discharged) AS gap
    FROM dated WHERE person IS NOT NULL AND claim IS NOT NULL AND admitted IS NOT NULL
    GROUP BY person, claim
)
SELECT (SELECT count(DISTINCT desynpuf_id) FROM load_beneficiary_summaries) AS members, count(*) AS stays,
       count(*) FILTER (gap IS NULL OR gap > 0) AS index_admissions,
       count(*) FILTER (gap BETWEEN 1 AND 30) AS readmissions,
       100 * readmissions / nullif(index_admissions, 0) AS readmit_rate_pct,
       avg(gap) FILTER (gap BETWEEN 1 AND 30) AS avg_days_readmit
FROM gaps

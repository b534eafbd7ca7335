-- The eligible stays, and whether their readmission was planned.
-- uses: eligible_admissions
WITH planned AS (
    SELECT DISTINCT beneficiary_id, claim_id AS readmit_claim_id, true AS is_planned
    FROM (SELECT *, unnest(['dx', 'proc', 'proc', 'proc', 'proc', 'proc', 'proc']) AS code_type,
                 unnest([dx_1, proc_1, proc_2, proc_3, proc_4, proc_5, proc_6]) AS code FROM stg_inpatient_claims)
    JOIN code_lists USING (code_type, code)
    WHERE list_kind = 'planned' AND admission_date IS NOT NULL
)
SELECT beneficiary_id, index_claim_id, is_30d_readmit, is_30d_readmit AND is_planned IS TRUE AS readmit_is_planned,
       is_30d_readmit AND NOT readmit_is_planned AS is_unplanned_readmit
FROM eligible_admissions LEFT JOIN planned USING (beneficiary_id, readmit_claim_id)

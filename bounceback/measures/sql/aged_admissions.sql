-- The eligible stays with the band of the member's age at admission.
-- uses: eligible_admissions, dim_beneficiary
SELECT e.*,
       (strftime(index_admission_date, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 10000 AS age,
       CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN 'under_18' WHEN age <= 44 THEN '18-44'
            WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' WHEN age <= 74 THEN '65-74'
            WHEN age <= 84 THEN '75-84' ELSE '85+' END AS age_band
FROM eligible_admissions e LEFT JOIN dim_beneficiary USING (beneficiary_id)

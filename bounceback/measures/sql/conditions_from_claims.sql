-- The chronic conditions that a person's claims establish in a year and the one before.
-- uses: claim_diagnoses
SELECT desynpuf_id AS beneficiary_id, calendar_year, category AS condition_name,
       count(DISTINCT day) FILTER (is_inpatient) AS inpatient_days,
       count(DISTINCT day) FILTER (NOT is_inpatient) AS other_days, min(day) AS first_date
FROM claim_diagnoses
JOIN code_lists USING (code)
JOIN unnest([2008, 2009, 2010]) years(calendar_year) ON year(day) BETWEEN calendar_year - 1 AND calendar_year
WHERE list_kind = 'condition' AND code_type = 'dx' AND desynpuf_id IS NOT NULL AND clm_id IS NOT NULL
GROUP BY ALL
HAVING inpatient_days >= 1 OR other_days >= 2

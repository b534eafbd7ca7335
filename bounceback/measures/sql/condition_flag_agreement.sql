-- The supplied condition flags against the conditions derived from claims.
-- uses: stg_beneficiaries, conditions_from_claims
WITH flags AS (
    SELECT DISTINCT beneficiary_id, calendar_year, flag[5:] AS condition_name, flagged
    FROM stg_beneficiaries UNPIVOT (flagged FOR flag IN (COLUMNS('^has_')))
)
SELECT calendar_year, condition_name,
       count(*) FILTER (flagged AND first_date IS NOT NULL) AS in_both,
       count(*) FILTER (flagged AND first_date IS NULL) AS flag_only,
       count(*) FILTER (NOT flagged AND first_date IS NOT NULL) AS claims_only,
       count(*) FILTER (NOT flagged AND first_date IS NULL) AS in_neither,
       100 * in_both / nullif(in_both + flag_only, 0) AS confirmed_pct
FROM flags LEFT JOIN conditions_from_claims USING (beneficiary_id, calendar_year, condition_name)
GROUP BY calendar_year, condition_name

-- Runs of consecutive years in which a member's tracked values stay the same.
-- uses: stg_beneficiaries
WITH years AS (
    SELECT DISTINCT beneficiary_id, calendar_year, state_cd, county_cd, esrd_ind, [*COLUMNS('^has_')]::INT[] AS flags
    FROM stg_beneficiaries
), runs AS (
    SELECT *, max(calendar_year) OVER (PARTITION BY beneficiary_id) AS last_year,
           calendar_year - row_number() OVER (
               PARTITION BY beneficiary_id, state_cd, county_cd, esrd_ind, flags ORDER BY calendar_year) AS run
    FROM years
)
SELECT beneficiary_id, min(calendar_year) AS from_year, max(calendar_year) AS to_year, state_cd, county_cd, esrd_ind,
       list_sum(flags)::INT AS chronic_condition_count, bool_or(calendar_year = last_year) AS is_current
FROM runs
GROUP BY beneficiary_id, state_cd, county_cd, esrd_ind, flags, run

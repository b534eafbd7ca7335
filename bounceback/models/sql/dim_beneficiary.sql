-- Each person's latest summary.
-- uses: stg_beneficiaries
SELECT DISTINCT beneficiary_id, birth_date, death_date, (2010 - year(birth_date))::INT AS age_at_2010,
       * EXCLUDE (beneficiary_id, calendar_year, birth_date, death_date),
       list_sum([*COLUMNS('^has_')]::INT[])::INT AS chronic_condition_count
FROM stg_beneficiaries s
WHERE NOT EXISTS (FROM stg_beneficiaries later
                  WHERE later.beneficiary_id = s.beneficiary_id AND later.calendar_year > s.calendar_year)

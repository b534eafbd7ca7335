-- The masked members with their numbers of stays.
-- uses: dim_beneficiary, fct_admission
SELECT sha256('example-salt:' || beneficiary_id) AS member_token,
       if(year(birth_date) < 1920, 1920, year(birth_date))::INT AS birth_year, year(death_date)::INT AS death_year, sex,
       if(count(*) OVER (PARTITION BY d.state_cd) >= 11, d.state_cd, NULL) AS state_cd, chronic_condition_count,
       (SELECT count(*) FROM fct_admission s WHERE s.beneficiary_id = d.beneficiary_id) AS stays
FROM dim_beneficiary d

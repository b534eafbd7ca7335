-- The sizes of the groups of look-alikes at each level of masking.
-- uses: dim_beneficiary
WITH sizes(masking_level, people) AS (
    SELECT 0, count(*) FROM dim_beneficiary GROUP BY birth_date, sex, state_cd, county_cd
    UNION ALL SELECT 1, count(*) FROM dim_beneficiary GROUP BY year(birth_date), sex, state_cd, county_cd
    UNION ALL SELECT 2, count(*) FROM dim_beneficiary GROUP BY year(birth_date), sex, state_cd
    UNION ALL SELECT 3, count(*) FROM dim_beneficiary GROUP BY year(birth_date), sex
)
SELECT masking_level, count(people) AS group_count, count(*) FILTER (people = 1) AS unique_members,
       coalesce(sum(people) FILTER (people < 11), 0)::BIGINT AS members_at_risk, min(people) AS smallest_group
FROM unnest([0, 1, 2, 3]) levels(masking_level) LEFT JOIN sizes USING (masking_level)
GROUP BY ALL

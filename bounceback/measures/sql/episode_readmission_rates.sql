-- The yearly rate over episodes beside that over stays.
-- uses: care_episodes, eligible_admissions
WITH followed AS (
    SELECT year(episode_start)::INT AS start_year, stays,
           lead(episode_start) OVER (PARTITION BY beneficiary_id ORDER BY episode_start) - episode_end AS gap
    FROM care_episodes
)
SELECT start_year, count(*) AS episodes, count(*) FILTER (stays > 1) AS merged_episodes,
       count(*) FILTER (gap BETWEEN 1 AND 30) AS readmitted_episodes,
       100 * readmitted_episodes / episodes AS episode_rate_pct,
       (SELECT 100 * avg(is_30d_readmit::INT) FROM eligible_admissions
        WHERE year(index_admission_date) = start_year) AS stay_rate_pct
FROM followed GROUP BY start_year

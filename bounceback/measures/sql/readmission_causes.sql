-- What the readmitted stays of each case group come back with.
-- uses: stay_pairs
WITH returned AS (
    SELECT *, count(next.drg_cd) OVER (PARTITION BY this.drg_cd, next.drg_cd) AS alike FROM stay_pairs WHERE readmitted
)
SELECT this.drg_cd AS drg_cd, count(*) AS readmissions, count(*) FILTER (gap <= 7) AS within_a_week,
       count(*) FILTER (next.drg_cd = this.drg_cd) AS same_drg,
       count(*) FILTER (next.primary_dx = this.primary_dx) AS same_primary_dx,
       first(next.drg_cd ORDER BY alike DESC, next.drg_cd) AS commonest_return_drg
FROM returned
GROUP BY this.drg_cd

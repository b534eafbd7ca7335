-- The hospitals connected by transfers of at least two people.
-- uses: stay_pairs
WITH RECURSIVE moves AS (
    SELECT beneficiary_id, unnest([this.provider_id, next.provider_id]) AS provider_id,
           unnest([next.provider_id, this.provider_id]) AS partner
    FROM stay_pairs WHERE transferred AND this.provider_id <> next.provider_id
), linked AS (
    SELECT provider_id, partner FROM moves GROUP BY ALL HAVING count(DISTINCT beneficiary_id) >= 2
), hospitals AS (
    SELECT this.provider_id, count(*) FILTER (NOT transferred) AS admissions,
           count(*) FILTER (readmitted) AS readmissions
    FROM stay_pairs WHERE this.provider_id IS NOT NULL GROUP BY ALL
), reached(provider_id, origin) AS (
    SELECT provider_id, provider_id FROM hospitals
    UNION SELECT partner, origin FROM reached JOIN linked USING (provider_id) WHERE origin < partner
)
SELECT provider_id, network_id, count(*) OVER network AS network_size,
       (SELECT count(*) FROM linked WHERE linked.provider_id = hospitals.provider_id) AS links,
       100 * sum(readmissions) OVER network / nullif(sum(admissions) OVER network, 0) AS network_rate_pct
FROM hospitals JOIN (SELECT provider_id, min(origin) AS network_id FROM reached GROUP BY ALL) USING (provider_id)
WINDOW network AS (PARTITION BY network_id)

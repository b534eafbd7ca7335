-- The transfers from each hospital to each other one.
-- uses: stay_pairs
SELECT a.this.provider_id AS from_provider, a.next.provider_id AS to_provider, count(*) AS transfers,
       count(DISTINCT a.beneficiary_id) AS members, count(*) FILTER (a.gap = 0) AS same_day_transfers,
       count(*) FILTER (b.readmitted) AS later_readmitted,
       count(*) / sum(count(*)) OVER (PARTITION BY from_provider) AS share_of_outflow
FROM stay_pairs a JOIN stay_pairs b ON b.beneficiary_id = a.beneficiary_id AND b.this.place = a.next.place
WHERE a.transferred AND a.this.provider_id <> a.next.provider_id
GROUP BY from_provider, to_provider

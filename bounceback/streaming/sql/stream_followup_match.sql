-- Each discharge with its first timely visit to a physician.
-- uses: dated_inpatient_claims, feed_rows
SELECT desynpuf_id AS beneficiary_id, nch_bene_dschrg_dt AS discharge_date, min(day) AS first_visit_date,
       count(day) > 0 AS followed_up
FROM (SELECT DISTINCT desynpuf_id, nch_bene_dschrg_dt FROM dated_inpatient_claims)
LEFT JOIN (FROM feed_rows WHERE claim_type = 'carrier') visit
    ON visit.beneficiary_id = desynpuf_id AND day BETWEEN nch_bene_dschrg_dt + 1 AND nch_bene_dschrg_dt + 7
   AND loaded_at < nch_bene_dschrg_dt + 121
WHERE desynpuf_id IS NOT NULL AND nch_bene_dschrg_dt IS NOT NULL
GROUP BY desynpuf_id, nch_bene_dschrg_dt

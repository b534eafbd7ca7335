-- One row per claim of any feed, from each segment's latest delivery, with the plan in force on its first day.
WITH delivered(claim_type, beneficiary_id, claim_id, segment, first_ymd, last_ymd, amount, loaded_at) AS (
    SELECT 'inpatient', desynpuf_id, clm_id, segment, clm_from_dt, clm_thru_dt, clm_pmt_amt, loaded_at
    FROM inpatient_claims
    UNION ALL
    SELECT 'outpatient', desynpuf_id, clm_id, segment, clm_from_dt, clm_thru_dt, clm_pmt_amt, loaded_at
    FROM outpatient_claims
    UNION ALL
    SELECT 'carrier', desynpuf_id, clm_id, NULL, clm_from_dt, clm_thru_dt, clm_pmt_amt, loaded_at FROM carrier_claims
    UNION ALL
    SELECT 'drug', desynpuf_id, pde_id, NULL, srvc_dt, srvc_dt, tot_rx_cst_amt, loaded_at FROM prescription_drug_events
), dated AS (
    SELECT *, try_strptime(regexp_extract(COLUMNS('(.*)_ymd')::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS "\1_day"
    FROM delivered WHERE beneficiary_id IS NOT NULL AND claim_id IS NOT NULL
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY claim_type, beneficiary_id, claim_id, segment
                                 ORDER BY loaded_at DESC, amount DESC, first_day DESC, last_day DESC) = 1 AS wins
    FROM dated
), encounters AS (
    SELECT claim_type, beneficiary_id, claim_id, min(first_day) FILTER (wins) AS service_start,
           max(last_day) FILTER (wins) AS service_end, (sum(amount) FILTER (wins))::DECIMAL(28, 2) AS total_amount,
           count(*) FILTER (wins) AS segments, count(*) AS deliveries
    FROM judged GROUP BY ALL
)
SELECT *, (SELECT first(plan_id ORDER BY start_date DESC, enrollment_id DESC)
           FROM plan_enrollment SEMI JOIN health_plans USING (plan_id)
           WHERE desynpuf_id = beneficiary_id
             AND service_start BETWEEN start_date AND coalesce(end_date, DATE 'infinity')) AS plan_id
FROM encounters

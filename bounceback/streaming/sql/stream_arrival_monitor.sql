-- The volume, defects and lateness of each seven days of loads.
-- uses: dated_inpatient_claims
SELECT window_start, count(*) AS row_count, count(*) FILTER (desynpuf_id IS NULL OR clm_id IS NULL) AS missing_id_rows,
       count(*) FILTER (clm_admsn_dt IS NULL) AS bad_date_rows,
       count(*) FILTER (nch_bene_dschrg_dt < loaded_at::DATE - 90) AS late_rows,
       coalesce(sum(clm_pmt_amt), 0)::DECIMAL(28, 2) AS total_paid
FROM (SELECT *, loaded_at::DATE - unnest(range(7))::INT AS window_start FROM dated_inpatient_claims)
GROUP BY ALL

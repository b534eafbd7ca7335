-- The values of the well-formed lines under their header names, and whether each fits its raw column's type.
-- uses: landed_fields
WITH header AS (
    SELECT file_path, width, lower(trim(text, ' ')) AS column_name, min(place) AS place
    FROM landed_fields WHERE line_no = 1 GROUP BY ALL
), declared AS (
    SELECT unnest(['beneficiary_2008', 'beneficiary_2009', 'beneficiary_2010']) AS raw_table,
           'bene_(birth|death)_dt|bene_(hi|smi|hmo)_cvrage_tot_mons|plan_cvrg_mos_num|sp_(alzhdmta|chf|chrnkidn|cncr'
           || '|copd|depressn|diabetes|ischmcht|osteoprs|ra_oa|strketia)' AS ints, NULL AS amounts
    UNION ALL VALUES
    ('inpatient_claims', 'segment|clm_(from|thru|admsn)_dt|nch_bene_dschrg_dt|clm_utlztn_day_cnt',
     'clm_(pmt|pass_thru_per_diem)_amt|nch_(prmry_pyr_clm_pd|bene_ip_ddctbl)_amt'
     || '|nch_bene_(pta_coinsrnc|blood_ddctbl)_lblty_am'),
    ('outpatient_claims', 'segment|clm_(from|thru)_dt', 'clm_pmt_amt'),
    ('carrier_claims', 'clm_(from|thru)_dt', 'clm_pmt_amt'),
    ('prescription_drug_events', 'srvc_dt|qty_dspnsd_num|days_suply_num', 'ptnt_pay_amt|tot_rx_cst_amt')
)
SELECT raw_table, file_path, line_no, place, column_name, value,
       CASE WHEN value IS NULL THEN true
            WHEN regexp_full_match(column_name, ints)
                THEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INT) IS NOT NULL
            WHEN regexp_full_match(column_name, amounts)
                THEN regexp_full_match(value, '[+-]?[0-9]{1,16}(\.[0-9]{1,2})?')
            ELSE true END AS fits
FROM landed_fields
JOIN header USING (file_path, width, place)
JOIN declared ON starts_with(file_path, raw_table || '/')
WHERE line_no <> 1

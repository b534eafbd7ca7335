-- The rows of the drug event files, read by position.
-- uses: landed_fields
WITH records AS (
    SELECT list(value ORDER BY place) AS cell
    FROM landed_fields
    WHERE starts_with(file_path, 'prescription_drug_events/') AND line_no <> 1 AND width = 8
    GROUP BY file_path, line_no
    HAVING bool_and(CASE
        WHEN value IS NULL THEN true
        WHEN place IN (3, 5, 6) THEN regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS INT) IS NOT NULL
        WHEN place IN (7, 8) THEN regexp_full_match(value, '[+-]?[0-9]{1,16}(\.[0-9]{1,2})?')
        ELSE true END)
)
SELECT cell[1] AS desynpuf_id, cell[2] AS pde_id, cell[3]::INT AS srvc_dt, cell[4] AS prod_srvc_id,
       cell[5]::INT AS qty_dspnsd_num, cell[6]::INT AS days_suply_num, cell[7]::DECIMAL(18, 2) AS ptnt_pay_amt,
       cell[8]::DECIMAL(18, 2) AS tot_rx_cst_amt
FROM records

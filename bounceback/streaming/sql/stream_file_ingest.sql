-- What the claim files give per raw table and year.
-- uses: judged_lines
WITH loaded AS (
    SELECT raw_table, file_path, raw_table = 'prescription_drug_events' AS is_drug,
           cell[if(is_drug, 'srvc_dt', 'clm_from_dt')]::INT AS ymd,
           cell[if(is_drug, 'tot_rx_cst_amt', 'clm_pmt_amt')]::DECIMAL(18, 2) AS amount
    FROM judged_lines WHERE reason IS NULL AND NOT starts_with(raw_table, 'beneficiary_')
)
SELECT raw_table, year(try_strptime(regexp_extract(ymd::VARCHAR, '^\d{8}$'), '%Y%m%d'))::INT AS claim_year,
       count(DISTINCT file_path) AS files, count(*) AS loaded_rows, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM loaded GROUP BY ALL

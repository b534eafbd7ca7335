-- The stays in the denominator of the readmission rate.
-- uses: fct_readmission_30d
SELECT * EXCLUDE (is_transfer_or_overlap) FROM fct_readmission_30d WHERE NOT is_transfer_or_overlap

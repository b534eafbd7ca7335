-- What the folder of each claim type and year holds.
-- uses: feed_rows
SELECT claim_type, year(day)::INT AS claim_year, count(*) AS row_count, count(DISTINCT beneficiary_id) AS beneficiaries,
       sum(amount)::DECIMAL(28, 2) AS total_amount
FROM feed_rows GROUP BY ALL

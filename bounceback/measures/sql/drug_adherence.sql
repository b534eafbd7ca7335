-- The days that a person's fills of a drug cover within a year, fill by fill: each begins when the one before runs out.
WITH RECURSIVE events AS (
    SELECT desynpuf_id AS beneficiary_id, prod_srvc_id AS drug_id, days_suply_num,
           try_strptime(regexp_extract(srvc_dt::VARCHAR, '^\d{8}$'), '%Y%m%d')::DATE AS day
    FROM prescription_drug_events
), fills AS (
    SELECT beneficiary_id, drug_id, year(day)::INT AS calendar_year, day, least(max(days_suply_num), 366) AS supply,
           row_number() OVER (PARTITION BY beneficiary_id, drug_id, year(day) ORDER BY day) AS place
    FROM events
    WHERE beneficiary_id IS NOT NULL AND drug_id IS NOT NULL AND day IS NOT NULL AND days_suply_num > 0
    GROUP BY beneficiary_id, drug_id, day
), taken AS (
    SELECT *, day AS begins FROM fills WHERE place = 1
    UNION ALL
    SELECT f.*, greatest(f.day, t.begins + t.supply)
    FROM fills f JOIN taken t USING (beneficiary_id, drug_id, calendar_year)
    WHERE f.place = t.place + 1
)
SELECT beneficiary_id, drug_id, calendar_year, count(*) AS fills, min(day) AS first_fill_date,
       (make_date(calendar_year + 1, 1, 1) - first_fill_date)::INT AS treatment_days,
       sum(greatest(least(supply, make_date(calendar_year + 1, 1, 1) - begins), 0))::INT AS covered_days,
       100 * covered_days / treatment_days AS covered_pct, 5 * covered_days >= 4 * treatment_days AS is_adherent
FROM taken
GROUP BY beneficiary_id, drug_id, calendar_year
HAVING count(*) >= 2

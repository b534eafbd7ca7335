-- Each stay as "this", the person's following stay as "next", and the days from discharge to that admission.
-- uses: fct_admission
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY beneficiary_id ORDER BY admission_date, claim_id) AS place
    FROM fct_admission
)
SELECT a.beneficiary_id, a AS this, b AS next, (b.admission_date - a.discharge_date)::INT AS gap,
       (gap BETWEEN 1 AND 30) IS TRUE AS readmitted, (gap <= 0) IS TRUE AS transferred
FROM numbered a
LEFT JOIN numbered b ON b.beneficiary_id = a.beneficiary_id AND b.place = a.place + 1

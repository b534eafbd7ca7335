-- Each person's spans, merged across gaps of up to 45 days.
WITH spans AS (
    SELECT desynpuf_id AS beneficiary_id, plan_id, start_date, end_date FROM plan_enrollment
    WHERE desynpuf_id IS NOT NULL AND start_date <= coalesce(end_date, start_date)
), openings AS (
    SELECT DISTINCT beneficiary_id, start_date AS period_start FROM spans s
    WHERE NOT EXISTS (
        FROM spans earlier
        WHERE earlier.beneficiary_id = s.beneficiary_id AND earlier.start_date < s.start_date
          AND (earlier.end_date IS NULL OR s.start_date - earlier.end_date - 1 <= 45))
)
SELECT s.beneficiary_id, period_start, if(count(end_date) = count(*), max(end_date), NULL) AS period_end,
       count(*) AS span_count, count(DISTINCT plan_id) AS plan_count
FROM spans s ASOF JOIN openings o ON o.beneficiary_id = s.beneficiary_id AND s.start_date >= o.period_start
GROUP BY ALL

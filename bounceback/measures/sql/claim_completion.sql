-- How complete each month of 2008 to 2010 was at the end of 2010, by the growth of all older months.
-- uses: feed_rows
WITH received AS (
    SELECT claim_type, date_diff('month', day, DATE '2010-12-01') AS age, date_diff('month', day, loaded_at) AS lag
    FROM feed_rows
    WHERE loaded_at < TIMESTAMP '2011-01-01' AND year(day) <= 2010
), months AS (
    SELECT claim_type, age, count(*) AS rows, 100 * count(*) >= max(count(*)) OVER (PARTITION BY claim_type) AS teaches
    FROM received GROUP BY claim_type, age
), growth AS (
    SELECT claim_type, step, count(*) FILTER (lag <= step) / nullif(count(*) FILTER (lag <= step + 1), 0) AS known
    FROM received JOIN months USING (claim_type, age), range(age) steps(step)
    WHERE teaches
    GROUP BY claim_type, step
), reported AS (
    SELECT claim_type, age, rows,
           (SELECT coalesce(product(known), 1) FROM growth g WHERE g.claim_type = feeds.claim_type AND step >= ages.age)
           * (rows IS NOT NULL)::INT AS share,
           (SELECT count(*) FROM months m WHERE m.claim_type = feeds.claim_type AND m.teaches AND m.age > ages.age)
           AS older_months
    FROM (SELECT DISTINCT claim_type FROM months) feeds CROSS JOIN range(36) ages(age)
    LEFT JOIN months USING (claim_type, age)
)
SELECT claim_type, (DATE '2010-12-01' - to_months(age::INT))::DATE AS month, coalesce(rows, 0) AS received_rows,
       100 * share AS complete_pct, rows / nullif(share, 0) AS expected_rows, older_months
FROM reported

-- Each feed's weekly rows against the median of the eight weeks before.
-- uses: feed_rows
WITH busy AS (
    SELECT raw_table, date_trunc('week', loaded_at)::DATE AS week_start, count(*) AS loaded FROM feed_rows GROUP BY ALL
), calendar AS (
    SELECT raw_table, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM busy GROUP BY raw_table
), weeks AS (
    SELECT raw_table, week_start, coalesce(loaded, 0) AS row_count
    FROM calendar LEFT JOIN busy USING (raw_table, week_start)
)
SELECT *, if(count(*) OVER earlier = 8, median(row_count) OVER earlier, NULL) AS baseline,
       CASE WHEN 2 * row_count < baseline THEN 'low' WHEN row_count > 2 * baseline THEN 'high'
            ELSE 'none' END AS anomaly
FROM weeks
WINDOW earlier AS (PARTITION BY raw_table ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)

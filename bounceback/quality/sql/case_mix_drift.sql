-- The population stability index of three columns from each year to the next.
-- uses: fct_admission
WITH seen AS (
    FROM (SELECT year(admission_date)::INT AS seen_in, drg_cd, primary_dx, provider_id FROM fct_admission)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (drg_cd, primary_dx, provider_id))
), years AS (
    SELECT seen_in AS admission_year FROM seen INTERSECT SELECT seen_in + 1 FROM seen
), counts AS (
    SELECT column_name, admission_year, value, count(*) FILTER (seen_in = admission_year) AS this_year,
           count(*) FILTER (seen_in < admission_year) AS last_year
    FROM seen JOIN years ON seen_in BETWEEN admission_year - 1 AND admission_year
    GROUP BY ALL
), shares AS (
    SELECT *, (this_year + 0.5) / sum(this_year + 0.5) OVER mix AS p,
           (last_year + 0.5) / sum(last_year + 0.5) OVER mix AS q
    FROM counts WINDOW mix AS (PARTITION BY column_name, admission_year)
)
SELECT column_name, admission_year, count(*) AS categories, count(*) FILTER (last_year = 0) AS new_categories,
       sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL

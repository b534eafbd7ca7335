-- Each person's yearly risk categories, without the outranked ones, and their total weight.
-- uses: stg_inpatient_claims
WITH RECURSIVE above(category, higher) AS (
    SELECT category, outranked_by FROM risk_categories
    UNION SELECT above.category, outranked_by FROM above JOIN risk_categories r ON r.category = higher
), diagnoses AS (
    SELECT beneficiary_id, year(admission_date)::INT AS calendar_year, unnest([*COLUMNS('^dx_')]) AS code
    FROM stg_inpatient_claims WHERE admission_date IS NOT NULL
), found AS (
    SELECT DISTINCT beneficiary_id, calendar_year, category, weight
    FROM diagnoses JOIN code_lists USING (code) JOIN risk_categories USING (category)
    WHERE list_kind = 'risk' AND code_type = 'dx'
), outranked AS (
    SELECT beneficiary_id, calendar_year, above.category
    FROM found JOIN above ON higher = found.category AND higher <> above.category
)
SELECT beneficiary_id, calendar_year, coalesce(string_agg(category, ',' ORDER BY category), '') AS categories,
       count(category)::INT AS category_count, coalesce(sum(weight), 0)::DECIMAL(12, 3) AS risk_score
FROM (SELECT DISTINCT beneficiary_id, calendar_year FROM diagnoses)
LEFT JOIN (FROM found ANTI JOIN outranked USING (beneficiary_id, calendar_year, category))
    USING (beneficiary_id, calendar_year)
GROUP BY ALL

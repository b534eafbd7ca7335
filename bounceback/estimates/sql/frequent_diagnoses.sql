-- The diagnosis codes with at least 0.5% of all occurrences.
-- uses: claim_diagnoses
SELECT code, count(*) AS approx_occurrences, (sum(count(*)) OVER ())::BIGINT AS total_occurrences
FROM claim_diagnoses GROUP BY code
QUALIFY approx_occurrences >= 0.005 * total_occurrences

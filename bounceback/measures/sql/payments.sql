-- What was paid for a person on a day: whole stays on their day of admission, and the other feeds' rows as stored.
-- uses: fct_admission, feed_rows
SELECT beneficiary_id, admission_date AS day, 'inpatient' AS claim_type, total_claim_payment AS amount, claim_id
FROM fct_admission
UNION ALL
SELECT beneficiary_id, day, claim_type, amount, NULL FROM feed_rows
WHERE claim_type <> 'inpatient' AND beneficiary_id IS NOT NULL AND day IS NOT NULL

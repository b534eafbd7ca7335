-- Each raw table's size against its published total.
SELECT t, row_count, expected::BIGINT AS expected, row_count = expected AS matches
FROM (VALUES
    ('BENEFICIARY_2008', 116352, (SELECT count(*) FROM beneficiary_2008)),
    ('BENEFICIARY_2009', 114538, (SELECT count(*) FROM beneficiary_2009)),
    ('BENEFICIARY_2010', 112137, (SELECT count(*) FROM beneficiary_2010)),
    ('INPATIENT_CLAIMS', 66773, (SELECT count(*) FROM inpatient_claims)),
    ('OUTPATIENT_CLAIMS', 790790, (SELECT count(*) FROM outpatient_claims)),
    ('CARRIER_CLAIMS', 5209572, (SELECT count(*) FROM carrier_claims)),
    ('PRESCRIPTION_DRUG_EVENTS', 3418797, (SELECT count(*) FROM prescription_drug_events))
) totals(t, expected, row_count)
ORDER BY t

-- The three yearly member summaries as one table.
SELECT *, 2008 AS calendar_year FROM beneficiary_2008
UNION ALL BY NAME SELECT *, 2009 AS calendar_year FROM beneficiary_2009
UNION ALL BY NAME SELECT *, 2010 AS calendar_year FROM beneficiary_2010

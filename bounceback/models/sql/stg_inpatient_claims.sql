-- The hospital claim segments that have both ids, under business names.
-- uses: staged_deliveries
SELECT * EXCLUDE (loaded_at) FROM staged_deliveries

-- The raw rows that have a tag, standardized.
-- uses: staged_loads
SELECT * EXCLUDE (loaded_at, load_date) FROM staged_loads

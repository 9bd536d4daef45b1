-- The raw table after the batches: a row stays unless a later batch replaces the year of its date.
-- uses: prepare_raw
WITH all_rows AS (
    SELECT * EXCLUDE (loaded_at) FROM parking_tickets_raw
    UNION ALL BY NAME
    SELECT * FROM prepare_raw
)
SELECT * EXCLUDE (source_year), source_year IS NOT NULL AS is_new
FROM all_rows AS stored
WHERE NOT EXISTS (
    SELECT 1
    FROM (SELECT DISTINCT source_year FROM prepare_raw) AS batch
    WHERE batch.source_year = year(stored.date_of_infraction)
        AND (stored.source_year IS NULL OR stored.source_year < batch.source_year)
)

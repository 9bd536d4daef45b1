-- The waiting batches in the shape of the raw table.
-- uses: prepare_raw
SELECT * EXCLUDE (source_year), NULL::TIMESTAMP AS loaded_at FROM prepare_raw

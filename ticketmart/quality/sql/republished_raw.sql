-- The raw table once the waiting batches have replaced their years.
-- uses: replace_raw_years
SELECT * EXCLUDE (is_new), NULL::TIMESTAMP AS loaded_at FROM replace_raw_years

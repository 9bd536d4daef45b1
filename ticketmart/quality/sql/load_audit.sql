-- What becomes of the rows of each waiting batch.
-- uses: parsed_batches
SELECT
    coalesce(source_year::VARCHAR, 'all') AS batch,
    count(*) AS rows_read,
    count(*) - count(parsed_date) AS rows_dropped,
    count(parsed_date) AS rows_loaded,
    count(*) FILTER (year(parsed_date) <> source_year) AS rows_other_year,
    count(parsed_date) FILTER (tag_number_masked IS NULL) AS rows_untagged
FROM parsed_batches
GROUP BY ROLLUP (source_year)

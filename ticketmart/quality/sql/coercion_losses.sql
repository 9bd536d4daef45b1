-- The values of each typed column that are missing, parsed or lost.
-- uses: parsed_batches
WITH cells AS (
    SELECT
        source_year,
        unnest(['date_of_infraction', 'infraction_code', 'set_fine_amount', 'time_of_infraction'])
            AS column_name,
        unnest([date_of_infraction, infraction_code, set_fine_amount, time_of_infraction]) AS given,
        unnest([parsed_date IS NULL, parsed_code IS NULL, parsed_fine IS NULL, parsed_time IS NULL])
            AS lost
    FROM parsed_batches
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY source_year, column_name, given) AS alike FROM cells
)
SELECT
    source_year,
    column_name,
    count(*) - count(given) AS missing,
    count(given) FILTER (NOT lost) AS parsed,
    count(given) FILTER (lost) AS junk,
    first(given ORDER BY alike DESC, given) FILTER (lost AND given IS NOT NULL) AS top_junk
FROM counted
GROUP BY source_year, column_name

-- Time-of-day totals and percentages for each year and for all years.
-- uses: fact_tickets
WITH filters AS (
    SELECT
        coalesce(infraction_year::VARCHAR, 'all') AS year_filter,
        count(time_of_day_bucket) AS timed,
        histogram(time_of_day_bucket) AS counts
    FROM fact_tickets
    GROUP BY ROLLUP (infraction_year)
), parts AS (
    SELECT *, unnest(['Morning', 'Afternoon', 'Evening', 'Night']) AS bucket FROM filters
)
SELECT
    year_filter,
    bucket,
    coalesce(counts[bucket], 0)::BIGINT AS tickets,
    (2000 * tickets + timed) // (2 * nullif(timed, 0)) / 10 AS share_pct
FROM parts

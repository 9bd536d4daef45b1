-- Each code's monthly tickets against the same month a year earlier.
-- uses: fact_tickets
WITH counts AS (
    SELECT infraction_code, infraction_year AS year, infraction_month AS month, count(*) AS n
    FROM fact_tickets
    GROUP BY ALL
), covered AS (
    SELECT year * 12 + month FROM counts
), paired AS (
    SELECT
        infraction_code,
        year,
        month,
        coalesce(now.n, 0) AS tickets,
        CASE WHEN (year - 1) * 12 + month IN (FROM covered) THEN coalesce(earlier.n, 0) END AS prior_tickets
    FROM counts AS now
    FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM counts) AS earlier
        USING (infraction_code, year, month)
    WHERE infraction_code IS NOT NULL AND year * 12 + month IN (FROM covered)
)
SELECT
    *,
    (tickets - prior_tickets) / nullif(prior_tickets, 0) AS growth,
    (sum(tickets) OVER (PARTITION BY infraction_code, year ORDER BY month))::BIGINT AS year_to_date
FROM paired

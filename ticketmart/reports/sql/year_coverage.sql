-- The years with tickets, and which of them lack a month.
-- uses: fact_tickets
WITH years AS (
    SELECT infraction_year AS year, count(DISTINCT infraction_month)::INTEGER AS months_covered
    FROM fact_tickets
    GROUP BY ALL
)
SELECT *, months_covered < 12 AS is_partial, year || if(is_partial, ' (partial)', '') AS year_label
FROM years
ORDER BY year

-- Mean and total tickets per calendar month.
-- uses: fact_tickets
SELECT
    infraction_month AS month,
    floor(count(*) / count(DISTINCT infraction_year) + 0.5) AS avg_monthly_tickets,
    count(*) AS total_tickets
FROM fact_tickets
GROUP BY ALL
ORDER BY month

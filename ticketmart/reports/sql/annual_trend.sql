-- Tickets and revenue per year.
-- uses: fact_tickets
SELECT
    infraction_year AS year,
    count(*) AS tickets,
    round(sum(set_fine_amount))::DECIMAL(20, 2) AS revenue_cad
FROM fact_tickets
GROUP BY ALL
ORDER BY year

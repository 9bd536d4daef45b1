-- Tickets and fines by every subset of month, code and address.
-- uses: fact_tickets
SELECT
    grouping(year_month, infraction_code, location2)::INTEGER AS rolled_up,
    year_month,
    infraction_code,
    location2,
    count(*) AS tickets,
    sum(set_fine_amount)::DECIMAL(20, 2) AS total_fines_cad
FROM (SELECT *, strftime(infraction_date, '%Y-%m') AS year_month FROM fact_tickets)
GROUP BY CUBE (year_month, infraction_code, location2)
HAVING count(*) > 0

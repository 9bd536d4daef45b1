-- Tickets per fine above zero.
-- uses: fact_tickets
SELECT set_fine_amount, count(*) AS ticket_count
FROM fact_tickets
GROUP BY ALL
HAVING set_fine_amount > 0
ORDER BY ALL

-- Tickets per weekday and hour.
-- uses: fact_tickets
SELECT day_of_week_num, day_of_week_name, infraction_hour, count(infraction_hour) AS tickets
FROM fact_tickets
GROUP BY ALL
HAVING tickets > 0
ORDER BY ALL

-- The 100 addresses with the most staged rows that have a qualifier.
-- uses: stage_tickets
SELECT location2 AS street_address, count(*) AS ticket_count
FROM stage_tickets
WHERE location1 IS NOT NULL AND location2 IS NOT NULL
GROUP BY ALL
ORDER BY ticket_count DESC, street_address
LIMIT 100

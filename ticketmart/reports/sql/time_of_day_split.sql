-- Tickets in each part of the day.
-- uses: fact_tickets
SELECT bucket, count(ticket_id) AS tickets
FROM (VALUES (1, 'Morning'), (2, 'Afternoon'), (3, 'Evening'), (4, 'Night')) AS parts(place, bucket)
LEFT JOIN fact_tickets ON time_of_day_bucket = bucket
GROUP BY place, bucket
ORDER BY place

-- Tickets and mean fine per weekday.
-- uses: fact_tickets
SELECT
    day_of_week_num,
    day_of_week_name,
    count(*) AS tickets,
    (2 * sum(cents) + sign(sum(cents)) * count(cents)) // (2 * count(cents)) / 100 AS avg_fine
FROM (SELECT *, (set_fine_amount * 100)::BIGINT AS cents FROM fact_tickets)
GROUP BY ALL
ORDER BY day_of_week_num

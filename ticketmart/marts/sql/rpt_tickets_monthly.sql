-- The monthly rollup. The mean is worked out in whole cents, so that halves are exact.
-- uses: fact_tickets
WITH tickets AS (
    SELECT
        *,
        (set_fine_amount * 100)::BIGINT AS cents,
        count(infraction_code) OVER (
            PARTITION BY infraction_year, infraction_month, infraction_code
        ) AS same_code
    FROM fact_tickets
)
SELECT
    infraction_year AS year,
    infraction_month AS month,
    strftime(infraction_date, '%Y-%m') AS year_month,
    count(*) AS ticket_count,
    sum(set_fine_amount)::DECIMAL(20, 2) AS total_fines_cad,
    (2 * sum(cents) + sign(sum(cents)) * count(cents)) // (2 * count(cents)) / 100 AS avg_fine_cad,
    count(DISTINCT infraction_code) AS unique_infraction_codes,
    count(DISTINCT location1) AS unique_streets,
    count(*) FILTER (is_weekend) AS weekend_ticket_count,
    count(*) FILTER (time_of_day_bucket = 'Morning') AS morning_ticket_count,
    count(*) FILTER (time_of_day_bucket = 'Afternoon') AS afternoon_ticket_count,
    count(*) FILTER (time_of_day_bucket = 'Evening') AS evening_ticket_count,
    count(*) FILTER (time_of_day_bucket = 'Night') AS night_ticket_count,
    first(infraction_code ORDER BY same_code DESC, infraction_code) AS top_infraction_code
FROM tickets
GROUP BY ALL
ORDER BY year, month

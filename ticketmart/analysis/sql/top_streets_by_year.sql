-- Each year's 100 busiest addresses.
-- uses: placed_tickets
WITH codes AS (
    SELECT infraction_year AS year, street_address, infraction_code, count(*) AS n
    FROM placed_tickets
    WHERE street_address IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT
        year,
        street_address,
        sum(n)::BIGINT AS tickets,
        first(infraction_code ORDER BY infraction_code IS NULL, n DESC, infraction_code) AS top_code,
        row_number() OVER (PARTITION BY year ORDER BY sum(n) DESC, street_address) AS place
    FROM codes
    GROUP BY year, street_address
)
SELECT
    now.year,
    now.place::INTEGER AS address_rank,
    now.street_address,
    now.tickets,
    earlier.place AS previous_rank,
    now.top_code AS top_infraction_code
FROM ranked AS now
LEFT JOIN ranked AS earlier ON earlier.street_address = now.street_address AND earlier.year = now.year - 1
WHERE now.place <= 100

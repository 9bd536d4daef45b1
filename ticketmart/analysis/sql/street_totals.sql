-- Tickets and fines per street.
-- uses: placed_tickets
WITH addresses AS (
    SELECT street, street_address, count(*) AS n, sum(set_fine_amount) AS fines
    FROM placed_tickets
    WHERE street IS NOT NULL
    GROUP BY ALL
)
SELECT
    street,
    sum(n)::BIGINT AS tickets,
    count(*) AS addresses,
    sum(fines)::DECIMAL(20, 2) AS total_fines_cad,
    first(street_address ORDER BY n DESC, street_address) AS top_address,
    max(n) / sum(n) AS top_address_share
FROM addresses
GROUP BY street

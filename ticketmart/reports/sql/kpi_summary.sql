-- The headline figures.
-- uses: fact_tickets
SELECT
    count(*) AS total_tickets,
    round(sum(set_fine_amount))::DECIMAL(20, 2) AS total_revenue_cad,
    (2 * sum(cents) + sign(sum(cents)) * count(*)) // (2 * count(*)) / 100 AS avg_fine_cad,
    count(DISTINCT infraction_code) AS unique_violation_types
FROM (SELECT *, (set_fine_amount * 100)::BIGINT AS cents FROM fact_tickets)

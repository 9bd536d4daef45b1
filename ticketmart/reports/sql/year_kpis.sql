-- The headline figures for each year and for all years.
-- uses: monthly_trend, kpi_summary
WITH years AS (
    SELECT year, sum(ticket_count)::BIGINT AS tickets, coalesce(sum(total_fines_cad), 0)::BIGINT AS revenue
    FROM monthly_trend
    GROUP BY year
)
SELECT
    year::VARCHAR AS year_filter,
    tickets,
    revenue::DECIMAL(20, 2) AS revenue_cad,
    (200 * revenue + sign(revenue) * tickets) // (2 * tickets) / 100 AS avg_fine_cad
FROM years
UNION ALL
SELECT 'all', total_tickets, coalesce(total_revenue_cad, 0), coalesce(avg_fine_cad, 0) FROM kpi_summary

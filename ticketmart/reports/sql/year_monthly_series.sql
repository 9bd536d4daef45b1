-- The monthly chart for each year and for all years.
-- uses: monthly_trend, monthly_seasonality
WITH points AS (
    SELECT year::VARCHAR AS year_filter, month, ticket_count AS tickets FROM monthly_trend
    UNION ALL
    SELECT 'all', month, avg_monthly_tickets::BIGINT FROM monthly_seasonality
)
SELECT year_filter, month, strftime(make_date(2000, month, 1), '%b') AS month_label, tickets FROM points

-- Each year's codes ranked by revenue.
-- uses: fact_tickets, dim_infraction_codes
WITH revenues AS (
    SELECT
        infraction_year AS year,
        infraction_code,
        count(*) AS tickets,
        coalesce(sum(set_fine_amount), 0)::DECIMAL(20, 2) AS revenue_cad
    FROM fact_tickets
    GROUP BY ALL
)
SELECT
    year,
    row_number() OVER ranking::INTEGER AS revenue_rank,
    infraction_code,
    infraction_description,
    tickets,
    revenue_cad,
    revenue_cad::DOUBLE / nullif(sum(revenue_cad) OVER (PARTITION BY year), 0) AS revenue_share,
    (sum(revenue_cad) OVER ranking)::DOUBLE / nullif(sum(revenue_cad) OVER (PARTITION BY year), 0)
        AS cumulative_share
FROM revenues LEFT JOIN dim_infraction_codes USING (infraction_code)
WINDOW ranking AS (PARTITION BY year ORDER BY revenue_cad DESC, infraction_code NULLS LAST)

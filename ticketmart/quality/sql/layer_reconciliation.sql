-- Per month, the rows that each layer counts.
-- uses: stage_tickets, fact_tickets
WITH layers AS (
    SELECT 'raw' AS layer, date_of_infraction AS infraction_date, tag_number_masked FROM parking_tickets_raw
    UNION ALL BY NAME SELECT 'staged' AS layer, * FROM stage_tickets
    UNION ALL BY NAME SELECT 'fact' AS layer, * FROM fact_tickets
)
SELECT
    year(infraction_date)::INTEGER AS year,
    month(infraction_date)::INTEGER AS month,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (tag_number_masked IS NULL) AS untagged_rows,
    count(*) FILTER (layer = 'staged') AS staged_rows,
    count(*) FILTER (layer = 'staged') - count(*) FILTER (layer = 'fact') AS duplicate_rows,
    count(*) FILTER (layer = 'fact') AS fact_rows,
    count(infraction_code) FILTER (layer = 'staged') AS code_dim_rows,
    count(location1) FILTER (layer = 'staged') AS location_dim_rows,
    count(infraction_hour) AS heatmap_tickets,
    count(*) FILTER (layer = 'fact' AND set_fine_amount > 0) AS fined_tickets
FROM layers
GROUP BY ALL

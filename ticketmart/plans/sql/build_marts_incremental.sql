-- The size of each model before and after a routine run.
-- uses: build_marts_full_refresh, build_marts_full_refresh of earlier_raw, fact_tickets_incremental
WITH merged(model, row_count, ticket_total) AS (
    SELECT 'fact_tickets', count(*), count(*) FROM fact_tickets_incremental
    UNION ALL
    SELECT 'rpt_tickets_monthly', count(DISTINCT date_trunc('month', infraction_date)), count(*)
    FROM fact_tickets_incremental
)
SELECT
    model,
    earlier.row_count AS rows_before,
    coalesce(merged.row_count, rebuilt.row_count) AS rows_after,
    coalesce(merged.ticket_total, rebuilt.ticket_total) AS ticket_total
FROM build_marts_full_refresh_of_earlier_raw AS earlier
JOIN build_marts_full_refresh AS rebuilt USING (model)
LEFT JOIN merged USING (model)

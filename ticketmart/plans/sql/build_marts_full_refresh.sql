-- The size of each model, and the tickets it stands for.
-- uses: fact_tickets, dim_infraction_codes, dim_locations, rpt_tickets_monthly, rpt_top_streets
WITH sizes(model, materialization, row_count, ticket_total) AS (
    SELECT 'stage_tickets', 'view', count(*), count(*) FROM stage_tickets
    UNION ALL SELECT 'enrich_tickets', 'view', count(*), count(*) FROM enrich_tickets
    UNION ALL SELECT 'fact_tickets', 'incremental', count(*), count(*) FROM fact_tickets
    UNION ALL SELECT 'dim_infraction_codes', 'table', count(*), sum(total_tickets) FROM dim_infraction_codes
    UNION ALL SELECT 'dim_locations', 'table', count(*), sum(ticket_count) FROM dim_locations
    UNION ALL SELECT 'rpt_tickets_monthly', 'table', count(*), sum(ticket_count) FROM rpt_tickets_monthly
    UNION ALL SELECT 'rpt_top_streets', 'table', count(*), sum(ticket_count) FROM rpt_top_streets
)
SELECT * REPLACE (coalesce(ticket_total, 0)::BIGINT AS ticket_total) FROM sizes

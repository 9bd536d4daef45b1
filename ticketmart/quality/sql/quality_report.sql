-- The declared checks on the seven models.
-- uses: fact_tickets, dim_infraction_codes, dim_locations, rpt_tickets_monthly, rpt_top_streets
WITH declared(model, column_name, is_key, found) AS (
    VALUES
    ('stage_tickets', 'tag_number_masked', false, (SELECT list(tag_number_masked) FROM stage_tickets)),
    ('stage_tickets', 'infraction_date', false, (SELECT list(infraction_date::TEXT) FROM stage_tickets)),
    ('enrich_tickets', 'tag_number_masked', false, (SELECT list(tag_number_masked) FROM enrich_tickets)),
    ('enrich_tickets', 'infraction_date', false, (SELECT list(infraction_date::TEXT) FROM enrich_tickets)),
    ('fact_tickets', 'ticket_id', true, (SELECT list(ticket_id) FROM fact_tickets)),
    ('fact_tickets', 'tag_number_masked', false, (SELECT list(tag_number_masked) FROM fact_tickets)),
    ('fact_tickets', 'infraction_date', false, (SELECT list(infraction_date::TEXT) FROM fact_tickets)),
    ('dim_infraction_codes', 'infraction_code_id', true,
        (SELECT list(infraction_code_id) FROM dim_infraction_codes)),
    ('dim_infraction_codes', 'infraction_code', true,
        (SELECT list(infraction_code::TEXT) FROM dim_infraction_codes)),
    ('dim_locations', 'location_key', true, (SELECT list(location_key) FROM dim_locations)),
    ('dim_locations', 'location1', false, (SELECT list(location1) FROM dim_locations)),
    ('rpt_tickets_monthly', 'year', false, (SELECT list(year::TEXT) FROM rpt_tickets_monthly)),
    ('rpt_tickets_monthly', 'month', false, (SELECT list(month::TEXT) FROM rpt_tickets_monthly)),
    ('rpt_tickets_monthly', 'year_month', true, (SELECT list(year_month) FROM rpt_tickets_monthly)),
    ('rpt_top_streets', 'street_address', true, (SELECT list(street_address) FROM rpt_top_streets)),
    ('rpt_top_streets', 'ticket_count', false, (SELECT list(ticket_count::TEXT) FROM rpt_top_streets))
), counted AS (
    SELECT
        model, column_name, 'not_null' AS check_name,
        coalesce(len(found) - list_count(found), 0) AS failures
    FROM declared
    UNION ALL
    SELECT
        model, column_name, 'unique',
        coalesce(len([n FOR n IN map_values(list_histogram(found)) IF n > 1]), 0)
    FROM declared
    WHERE is_key
)
SELECT *, failures = 0 AS passed FROM counted

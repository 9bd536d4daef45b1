-- Every ticket with both dimensions.
-- uses: fact_tickets, dim_infraction_codes, dim_locations
SELECT
    ticket_id,
    tag_number_masked,
    infraction_date,
    time_of_infraction,
    infraction_code,
    ticket.location2,
    set_fine_amount,
    infraction_code_id,
    code.infraction_description AS standard_description,
    standard_fine_amount,
    (set_fine_amount - standard_fine_amount)::DECIMAL(11, 2) AS fine_difference,
    location_key,
    location_display,
    ticket_count AS location_tickets
FROM fact_tickets AS ticket
LEFT JOIN dim_infraction_codes AS code USING (infraction_code)
LEFT JOIN dim_locations AS place
    ON ticket.location1 = place.location1 AND ticket.location2 IS NOT DISTINCT FROM place.location2

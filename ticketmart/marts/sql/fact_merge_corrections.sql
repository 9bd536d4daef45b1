-- The fact after the waiting batches have been upserted into it.
-- uses: fact_tickets, fact_tickets of batch_rows
WITH merged AS (
    SELECT *, 'kept' AS origin
    FROM fact_tickets ANTI JOIN fact_tickets_of_batch_rows USING (ticket_id)
    UNION ALL
    SELECT *, if(ticket_id IN (SELECT ticket_id FROM fact_tickets), 'replaced', 'inserted')
    FROM fact_tickets_of_batch_rows
)
SELECT
    ticket_id, tag_number_masked, infraction_date, infraction_code, infraction_description,
    set_fine_amount, time_of_infraction, location1, location2, officer_tag_number, province, origin
FROM merged

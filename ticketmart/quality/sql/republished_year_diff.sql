-- The tickets that the waiting batches add, remove or change.
-- uses: fact_tickets, fact_tickets of republished_raw
WITH compared AS (
    SELECT
        coalesce(was.tag_number_masked, now.tag_number_masked) AS tag_number_masked,
        coalesce(was.infraction_date, now.infraction_date) AS infraction_date,
        coalesce(was.time_of_infraction, now.time_of_infraction) AS time_of_infraction,
        coalesce(was.infraction_code, now.infraction_code) AS infraction_code,
        coalesce(was.location2, now.location2) AS location2,
        CASE
            WHEN was.ticket_id IS NULL THEN 'added'
            WHEN now.ticket_id IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(
            ',',
            CASE WHEN was.infraction_description IS DISTINCT FROM now.infraction_description
                THEN 'infraction_description' END,
            CASE WHEN was.location1 IS DISTINCT FROM now.location1 THEN 'location1' END,
            CASE WHEN was.officer_tag_number IS DISTINCT FROM now.officer_tag_number
                THEN 'officer_tag_number' END,
            CASE WHEN was.province IS DISTINCT FROM now.province THEN 'province' END,
            CASE WHEN was.set_fine_amount IS DISTINCT FROM now.set_fine_amount
                THEN 'set_fine_amount' END
        ) END AS changed_columns,
        was.set_fine_amount AS old_fine,
        now.set_fine_amount AS new_fine
    FROM fact_tickets AS was
    FULL JOIN fact_tickets_of_republished_raw AS now
        ON was.ticket_id = now.ticket_id AND was.infraction_code IS NOT DISTINCT FROM now.infraction_code
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''

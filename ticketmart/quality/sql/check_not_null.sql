-- One row per ticket and reported column that is null in it.
-- uses: fact_tickets
WITH flagged AS (
    SELECT
        unnest([
            CASE WHEN infraction_code IS NULL THEN 'infraction_code' END,
            CASE WHEN set_fine_amount IS NULL THEN 'set_fine_amount' END,
            CASE WHEN location1 IS NULL THEN 'location1' END,
            CASE WHEN location2 IS NULL THEN 'location2' END,
            CASE WHEN infraction_hour IS NULL THEN 'infraction_hour' END
        ]) AS column_name,
        ticket_id, tag_number_masked, infraction_date, time_of_infraction, infraction_code, location2
    FROM fact_tickets
)
SELECT * FROM flagged WHERE column_name IS NOT NULL

-- The tickets delivered more than once.
-- uses: stage_tickets
SELECT
    tag_number_masked, infraction_date, time_of_infraction, infraction_code, location2,
    count(*) AS copies,
    count(DISTINCT (infraction_description, location1, officer_tag_number, province, set_fine_amount))
        AS versions,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [infraction_description]) > 1 THEN 'infraction_description' END,
        CASE WHEN count(DISTINCT [location1]) > 1 THEN 'location1' END,
        CASE WHEN count(DISTINCT [officer_tag_number]) > 1 THEN 'officer_tag_number' END,
        CASE WHEN count(DISTINCT [province]) > 1 THEN 'province' END,
        CASE WHEN count(DISTINCT [set_fine_amount]) > 1 THEN 'set_fine_amount' END
    ) AS differing_columns,
    min(set_fine_amount) AS min_fine,
    max(set_fine_amount) AS max_fine
FROM stage_tickets
GROUP BY tag_number_masked, infraction_date, time_of_infraction, infraction_code, location2
HAVING count(*) > 1

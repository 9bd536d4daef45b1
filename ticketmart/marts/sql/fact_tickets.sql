-- The first copy of each ticket, with its key.
-- uses: enrich_tickets
SELECT DISTINCT ON (tag_number_masked, infraction_date, time_of_infraction, infraction_code, location2)
    md5(concat_ws(
        '-',
        tag_number_masked,
        infraction_date,
        time_of_infraction,
        coalesce(infraction_code, 0),
        coalesce(location2, '_dbt_utils_surrogate_key_null_')
    )) AS ticket_id,
    *
FROM enrich_tickets
ORDER BY
    set_fine_amount NULLS LAST,
    infraction_description NULLS LAST,
    location1 NULLS LAST,
    officer_tag_number NULLS LAST,
    province NULLS LAST

-- The tickets with their address, street and moment, each null where it is unknown.
-- uses: fact_tickets
SELECT
    *,
    nullif(location2, 'NAN') AS street_address,
    nullif(regexp_replace(
        trim(regexp_replace(street_address, '[\t-\r\x{85}\pZ]+', ' ', 'g'), ' '), '^[0-9]+ ', ''
    ), '') AS street,
    CASE
        WHEN regexp_full_match(time_of_infraction, '[0-9]{2}[0-5][0-9]')
            AND time_of_infraction BETWEEN '0001' AND '2359'
        THEN infraction_date + to_minutes(infraction_hour * 60 + right(time_of_infraction, 2)::INTEGER)
    END AS moment
FROM fact_tickets

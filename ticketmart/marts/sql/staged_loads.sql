-- The staged rows with the UTC time they were loaded. DuckDB's upper() does not expand ß.
SELECT
    tag_number_masked,
    date_of_infraction AS infraction_date,
    infraction_code,
    trim(infraction_description, ' ') AS infraction_description,
    set_fine_amount,
    lpad(time_of_infraction, 4, '0') AS time_of_infraction,
    nullif(upper(replace(trim(location1, ' '), 'ß', 'SS')), '') AS location1,
    nullif(upper(replace(trim(location2, ' '), 'ß', 'SS')), '') AS location2,
    nullif(officer_tag_number, '') AS officer_tag_number,
    nullif(upper(replace(trim(province, ' '), 'ß', 'SS')), '') AS province,
    make_timestamp(epoch_us(loaded_at)) AS loaded_at,
    DATE '1970-01-01' + floor(epoch_us(loaded_at) / 86400e6)::INTEGER AS load_date
FROM parking_tickets_raw
WHERE tag_number_masked IS NOT NULL

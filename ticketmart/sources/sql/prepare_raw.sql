-- The waiting rows that have a valid date, typed.
-- uses: parsed_batches
SELECT
    source_year,
    tag_number_masked,
    parsed_date AS date_of_infraction,
    parsed_code AS infraction_code,
    coalesce(stripped_infraction_description, 'nan') AS infraction_description,
    parsed_fine AS set_fine_amount,
    printf('%04d', coalesce(parsed_time, 0)) AS time_of_infraction,
    coalesce(upper(replace(stripped_location1, 'ß', 'SS')), 'NAN') AS location1,
    coalesce(upper(replace(stripped_location2, 'ß', 'SS')), 'NAN') AS location2,
    officer_tag_number,
    province
FROM parsed_batches
WHERE parsed_date IS NOT NULL

-- Every waiting row, with what its date, code, fine and time read as.
WITH stripped AS (
    SELECT
        *,
        regexp_replace(
            COLUMNS('(.*infraction.*|set_fine_amount|location.)'),
            '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        ) AS 'stripped_\1'
    FROM ticket_batches
), numbers AS (
    SELECT
        *,
        regexp_extract(
            COLUMNS('stripped_(infraction_code|set_fine_amount|time_of_infraction)'),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'
        ) AS 'number_\1'
    FROM stripped
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(stripped_date_of_infraction, '[0-9]{8}')
            AND stripped_date_of_infraction >= '0001'
        THEN try_strptime(stripped_date_of_infraction, '%Y%m%d')::DATE
    END AS parsed_date,
    try_cast(trunc(try_cast(number_infraction_code AS DECIMAL(38, 20))) AS INTEGER) AS parsed_code,
    try_cast(
        round(try_cast(number_set_fine_amount AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)
    ) AS parsed_fine,
    try_cast(trunc(try_cast(number_time_of_infraction AS DECIMAL(38, 20))) AS INTEGER) AS parsed_time
FROM numbers

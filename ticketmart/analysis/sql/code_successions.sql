-- Each code that the next one with the same wording took over from, stray rows aside.
-- uses: stage_tickets, dim_infraction_codes
WITH placed AS (
    SELECT
        infraction_code,
        infraction_date,
        count(*) OVER (PARTITION BY infraction_code) AS total,
        count(*) OVER (PARTITION BY infraction_code ORDER BY last_day(infraction_date)) AS so_far,
        count(*) OVER (PARTITION BY infraction_code ORDER BY last_day(infraction_date) DESC) AS onward
    FROM stage_tickets
), spans AS (
    SELECT infraction_code, min(infraction_date) AS used_from, max(infraction_date) AS used_to
    FROM placed
    WHERE 200 * least(so_far, onward) > total
    GROUP BY infraction_code
), named AS (
    SELECT
        *,
        trim(regexp_replace(
            regexp_replace(upper(infraction_description), '\([^()]*\)', ' ', 'g'), '[^\pL\pN]+', ' ', 'g'
        )) AS violation
    FROM dim_infraction_codes JOIN spans USING (infraction_code)
), in_turn AS (
    SELECT *, row_number() OVER (PARTITION BY violation ORDER BY used_from, infraction_code) AS turn
    FROM named
    WHERE violation NOT IN ('', 'NAN')
)
SELECT
    violation,
    retired.infraction_code AS retired_code,
    retired.used_to AS retired_on,
    retired.standard_fine_amount AS retired_fine,
    successor.infraction_code AS successor_code,
    successor.used_from AS succeeded_on,
    successor.standard_fine_amount AS successor_fine
FROM in_turn AS retired JOIN in_turn AS successor USING (violation)
WHERE successor.turn = retired.turn + 1
    AND last_day(successor.used_from) >= last_day(retired.used_to)
    AND (successor.used_to > last_day(retired.used_to) OR successor.used_from > retired.used_to)

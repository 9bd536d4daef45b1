-- The tickets whose every row is dated before the mark of its load.
-- uses: staged_loads
WITH marked AS (
    SELECT
        *,
        max(infraction_date) OVER (
            ORDER BY load_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS mark
    FROM staged_loads
)
SELECT
    tag_number_masked, infraction_date, time_of_infraction, infraction_code, location2,
    min(load_date) AS first_load_date,
    arg_min(mark, load_date) AS mark_date,
    (arg_min(mark, load_date) - infraction_date)::INTEGER AS days_behind
FROM marked
GROUP BY tag_number_masked, infraction_date, time_of_infraction, infraction_code, location2
HAVING bool_and(coalesce(infraction_date < mark, false))

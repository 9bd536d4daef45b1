-- Every hour of the week with its tickets and colour intensity.
-- uses: hour_day_heatmap
WITH week AS (
    SELECT (cell // 24)::INTEGER AS day_of_week_num, (cell % 24)::INTEGER AS infraction_hour
    FROM range(168) AS cells(cell)
), filled AS (
    SELECT
        day_of_week_num,
        infraction_hour,
        coalesce(tickets, 0) AS tickets,
        (SELECT coalesce(max(tickets), 1) FROM hour_day_heatmap) AS peak
    FROM week LEFT JOIN hour_day_heatmap USING (day_of_week_num, infraction_hour)
)
SELECT * EXCLUDE (peak), (60 + (2 * 880 * tickets + peak) // (2 * peak)) / 1000 AS intensity
FROM filled

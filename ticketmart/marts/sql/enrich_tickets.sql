-- The staged rows with their calendar and time-of-day columns.
-- uses: stage_tickets
SELECT
    *,
    year(infraction_date)::INTEGER AS infraction_year,
    month(infraction_date)::INTEGER AS infraction_month,
    day(infraction_date)::INTEGER AS infraction_day,
    dayofweek(infraction_date)::INTEGER AS day_of_week_num,
    dayname(infraction_date) AS day_of_week_name,
    weekofyear(infraction_date)::INTEGER AS iso_week,
    quarter(infraction_date)::INTEGER AS infraction_quarter,
    try_cast(regexp_extract(time_of_infraction, '^([0-9]{2})[0-9]{2}$', 1) AS INTEGER) AS infraction_hour,
    CASE
        WHEN infraction_hour < 6 OR infraction_hour > 22 THEN 'Night'
        WHEN infraction_hour < 12 THEN 'Morning'
        WHEN infraction_hour < 18 THEN 'Afternoon'
        WHEN infraction_hour < 23 THEN 'Evening'
    END AS time_of_day_bucket,
    isodow(infraction_date) > 5 AS is_weekend
FROM stage_tickets

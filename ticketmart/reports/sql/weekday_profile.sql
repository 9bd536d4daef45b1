-- The weekday report with short labels and a weekend flag.
-- uses: day_of_week
SELECT
    day_of_week_num,
    left(day_of_week_name, 3) AS day_label,
    tickets,
    avg_fine,
    day_label IN ('Sat', 'Sun') AS is_weekend
FROM day_of_week

-- The gaps between each address's ticketed days, and its longest streak.
-- uses: placed_tickets
WITH days AS (
    SELECT
        *,
        infraction_date - lag(infraction_date) OVER in_time AS gap,
        infraction_date - (row_number() OVER in_time)::INTEGER AS island
    FROM (SELECT DISTINCT street_address, infraction_date FROM placed_tickets)
    WHERE street_address IS NOT NULL
    WINDOW in_time AS (PARTITION BY street_address ORDER BY infraction_date)
), streaks AS (
    SELECT *, count(*) OVER (PARTITION BY street_address, island) AS streak FROM days
)
SELECT
    street_address,
    count(*) AS active_days,
    max(infraction_date) AS last_date,
    median(gap) AS median_gap_days,
    max(gap)::INTEGER AS max_gap_days,
    max(streak)::INTEGER AS longest_streak_days
FROM streaks
GROUP BY street_address

-- The missed tickets that each length of look-back would catch.
-- uses: incremental_missed_tickets
SELECT DISTINCT
    days_behind AS lookback_days,
    count(*) OVER (ORDER BY days_behind) AS tickets_caught,
    rank() OVER (ORDER BY days_behind DESC) - 1 AS tickets_still_missed,
    cume_dist() OVER (ORDER BY days_behind) AS caught_share
FROM incremental_missed_tickets

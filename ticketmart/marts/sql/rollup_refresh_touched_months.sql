-- The monthly rollup, with the months that rows loaded since the previous run are dated in.
-- uses: rpt_tickets_monthly, staged_loads
SELECT
    *,
    year_month IN (
        SELECT strftime(infraction_date, '%Y-%m') FROM staged_loads WHERE load_date >= '2024-01-15'
    ) AS refreshed
FROM rpt_tickets_monthly

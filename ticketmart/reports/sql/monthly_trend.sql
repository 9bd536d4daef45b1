-- The monthly series, with revenue in whole amounts.
-- uses: rpt_tickets_monthly
SELECT
    * EXCLUDE (unique_infraction_codes, unique_streets, top_infraction_code, weekend_ticket_count)
    REPLACE (round(total_fines_cad)::DECIMAL(20, 2) AS total_fines_cad),
    weekend_ticket_count
FROM rpt_tickets_monthly
ORDER BY year, month

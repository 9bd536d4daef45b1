-- Each pair of qualifier and address.
-- uses: stage_tickets
SELECT
    md5(location1 || '-' || coalesce(location2, '')) AS location_key,
    location1,
    location2,
    location1 || coalesce(' at ' || location2, '') AS location_display,
    count(*) AS ticket_count
FROM stage_tickets
WHERE location1 IS NOT NULL
GROUP BY ALL

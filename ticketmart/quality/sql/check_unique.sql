-- The ticket ids, and the pairs of tag and date, that several tickets share.
-- uses: fact_tickets
WITH keyed AS (
    SELECT 'ticket_id' AS check_name, ticket_id AS key_value FROM fact_tickets
    UNION ALL
    SELECT 'tag_date', tag_number_masked || '|' || infraction_date FROM fact_tickets
)
SELECT *, count(*) AS occurrences FROM keyed GROUP BY ALL HAVING count(*) > 1

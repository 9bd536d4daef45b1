-- Every day's tickets against the same weekday in the eight weeks before.
-- uses: fact_tickets
WITH days AS (
    SELECT unnest(generate_series(min(infraction_date), max(infraction_date), INTERVAL 1 DAY))::DATE
        AS infraction_date
    FROM fact_tickets
), counts AS (
    SELECT
        infraction_date,
        count(ticket_id) AS tickets,
        row_number() OVER (ORDER BY infraction_date) AS day_no
    FROM days LEFT JOIN fact_tickets USING (infraction_date)
    GROUP BY infraction_date
), compared AS (
    SELECT
        infraction_date,
        tickets,
        CASE WHEN day_no > 27 THEN avg(tickets) OVER (ORDER BY day_no ROWS 27 PRECEDING) END AS mean_28d,
        CASE WHEN day_no > 56 THEN median(tickets) OVER (
            PARTITION BY day_no % 7 ORDER BY day_no ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
        ) END AS baseline
    FROM counts
)
SELECT
    *,
    CASE
        WHEN baseline IS NULL THEN 'unknown'
        WHEN tickets > 2 * baseline THEN 'high'
        WHEN 2 * tickets < baseline THEN 'low'
        ELSE 'normal'
    END AS status
FROM compared

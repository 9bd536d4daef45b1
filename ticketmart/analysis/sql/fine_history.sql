-- Each code's usual fine as periods of validity.
-- uses: fact_tickets
WITH fined AS (
    SELECT infraction_code, date_trunc('month', infraction_date)::DATE AS month, set_fine_amount
    FROM fact_tickets
    WHERE infraction_code IS NOT NULL AND set_fine_amount > 0
), usual AS (
    SELECT infraction_code, month, set_fine_amount AS usual_fine
    FROM fined
    GROUP BY infraction_code, month, set_fine_amount
    QUALIFY 1 = row_number() OVER (
        PARTITION BY infraction_code, month ORDER BY count(*) DESC, set_fine_amount
    )
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY infraction_code ORDER BY month)
            - row_number() OVER (PARTITION BY infraction_code, usual_fine ORDER BY month) AS island
    FROM usual
)
SELECT
    infraction_code,
    min(month) AS valid_from,
    lead(min(month)) OVER (PARTITION BY infraction_code ORDER BY min(month)) AS valid_to,
    usual_fine,
    count(*) AS tickets,
    count(*) FILTER (set_fine_amount <> usual_fine) AS off_schedule_tickets
FROM fined JOIN islands USING (infraction_code, month)
GROUP BY infraction_code, usual_fine, island

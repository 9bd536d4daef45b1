-- Each month rebuilt from all rows that had been loaded by each load that touched it.
-- uses: staged_loads
WITH dated AS (
    SELECT
        *,
        year(infraction_date)::INTEGER AS year,
        month(infraction_date)::INTEGER AS month,
        make_timestamp(epoch_us(loaded_at))::DATE AS loaded_on
    FROM staged_loads
), states AS (
    SELECT
        year,
        month,
        loads.load_date,
        min(loaded_on) = loads.load_date AS is_new,
        min(set_fine_amount) AS fine,
        min(set_fine_amount) FILTER (loaded_on < loads.load_date) AS old_fine
    FROM (SELECT DISTINCT year, month, loaded_on AS load_date FROM dated) AS loads JOIN dated USING (year, month)
    WHERE loaded_on <= loads.load_date
    GROUP BY year, month, loads.load_date, tag_number_masked, infraction_date, time_of_infraction, infraction_code, location2
)
SELECT
    year,
    month,
    load_date,
    count(*) AS ticket_count,
    sum(fine)::DECIMAL(20, 2) AS total_fines_cad,
    count(*) FILTER (is_new) AS new_tickets,
    count(*) FILTER (NOT is_new AND fine IS DISTINCT FROM old_fine) AS repriced_tickets,
    ticket_count / max(ticket_count) OVER (PARTITION BY year, month) AS completeness
FROM states
GROUP BY year, month, load_date

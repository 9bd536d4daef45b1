-- Earlier and appended rows per month.
-- uses: prepare_raw
SELECT
    year(date_of_infraction)::INTEGER AS year,
    month(date_of_infraction)::INTEGER AS month,
    count(loaded_at) AS kept_rows,
    count(source_year) AS new_rows,
    sum(set_fine_amount)::DECIMAL(20, 2) AS total_fines_cad
FROM (SELECT * FROM parking_tickets_raw UNION ALL BY NAME SELECT * FROM prepare_raw)
GROUP BY ALL

-- The years in the raw table.
SELECT
    year(date_of_infraction)::INTEGER AS partition_year,
    count(*) AS row_count,
    min(date_of_infraction) AS first_date,
    max(date_of_infraction) AS last_date,
    make_timestamp(epoch_us(max(loaded_at))) AS last_loaded_at
FROM parking_tickets_raw
GROUP BY ALL
ORDER BY partition_year

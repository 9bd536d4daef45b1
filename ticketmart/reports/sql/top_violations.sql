-- The 15 most used codes with their first and last year.
-- uses: ranked_codes
SELECT
    place AS row_no,
    infraction_description,
    standard_fine_amount,
    total_tickets,
    year(first_seen_date)::INTEGER AS first_year,
    year(last_seen_date)::INTEGER AS last_year
FROM ranked_codes
WHERE place <= 15

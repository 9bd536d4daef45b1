-- The infraction dimension, numbered from the most used code.
-- uses: dim_infraction_codes
SELECT *, row_number() OVER (ORDER BY total_tickets DESC, infraction_code)::INTEGER AS place
FROM dim_infraction_codes

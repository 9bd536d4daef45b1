-- The 100 most used codes.
-- uses: ranked_codes
SELECT * EXCLUDE (infraction_code_id, infraction_code, place)
FROM ranked_codes
WHERE place <= 100
ORDER BY place

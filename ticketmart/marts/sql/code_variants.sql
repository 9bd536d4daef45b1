-- Each code's pairs of description and fine, most frequent first.
-- uses: stage_tickets
SELECT
    infraction_code,
    row_number() OVER (
        PARTITION BY infraction_code
        ORDER BY count(*) DESC, infraction_description NULLS LAST, set_fine_amount NULLS LAST
    )::INTEGER AS variant_rank,
    infraction_description,
    set_fine_amount,
    count(*) AS occurrence_count
FROM stage_tickets
WHERE infraction_code IS NOT NULL
GROUP BY infraction_code, infraction_description, set_fine_amount

-- Each code with its usual description and fine.
-- uses: stage_tickets, code_variants
SELECT
    md5(infraction_code::VARCHAR) AS infraction_code_id,
    infraction_code,
    usual.infraction_description,
    usual.set_fine_amount AS standard_fine_amount,
    count(*) AS total_tickets,
    min(infraction_date) AS first_seen_date,
    max(infraction_date) AS last_seen_date
FROM stage_tickets JOIN code_variants AS usual USING (infraction_code)
WHERE variant_rank = 1
GROUP BY ALL

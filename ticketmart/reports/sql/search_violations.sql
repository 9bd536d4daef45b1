-- The violations that each search finds, in its order. English collates like the Unicode root.
-- uses: ranked_codes, fact_tickets
WITH report AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY coalesce(infraction_description, '') COLLATE en) AS by_text,
        dense_rank() OVER (ORDER BY standard_fine_amount NULLS FIRST) AS by_fine,
        (SELECT count(*) FROM fact_tickets) AS all_tickets
    FROM ranked_codes
    WHERE place <= 100
)
SELECT
    search_id,
    row_number() OVER (
        PARTITION BY search_id
        ORDER BY
            CASE sort_by WHEN 'description' THEN by_text WHEN 'fine' THEN by_fine ELSE total_tickets END
                * CASE sort_direction WHEN 'asc' THEN 1 ELSE -1 END,
            place
    )::INTEGER AS row_no,
    infraction_description,
    standard_fine_amount,
    total_tickets,
    (20000 * total_tickets + all_tickets) // (2 * all_tickets) / 100 AS share_pct
FROM dashboard_searches
JOIN report ON contains(lower(coalesce(infraction_description, '')), lower(coalesce(search_text, '')))

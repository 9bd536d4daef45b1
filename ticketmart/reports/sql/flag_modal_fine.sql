-- The fine distribution with its most common amounts flagged.
-- uses: fine_distribution
SELECT *, rank() OVER (ORDER BY ticket_count DESC) = 1 AS is_modal FROM fine_distribution

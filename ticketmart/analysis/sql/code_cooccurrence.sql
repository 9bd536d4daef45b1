-- The pairs of codes that share at least two visits.
-- uses: placed_tickets
WITH seen AS (
    SELECT DISTINCT street_address, infraction_date, infraction_code AS code
    FROM placed_tickets
    WHERE street_address IS NOT NULL AND infraction_code IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS visits FROM seen
)
SELECT
    a.code AS code_a,
    b.code AS code_b,
    count(*) AS visits_both,
    a.visits AS visits_a,
    b.visits AS visits_b,
    count(*) * (SELECT count(DISTINCT (street_address, infraction_date)) FROM seen)
        / (a.visits * b.visits) AS lift
FROM counted AS a JOIN counted AS b USING (street_address, infraction_date)
WHERE a.code < b.code
GROUP BY a.code, b.code, a.visits, b.visits
HAVING count(*) >= 2

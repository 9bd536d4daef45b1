-- The years that each load request processes.
-- uses: resource_catalog
WITH offered AS (
    SELECT source_year AS year, count(*) AS resources
    FROM resource_catalog
    WHERE source_year IS NOT NULL
    GROUP BY source_year
), ruled AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(year_list, ' *[0-9]{1,4} *(, *[0-9]{1,4} *)*') THEN 'explicit'
            WHEN year_list <> '' THEN 'invalid'
            WHEN full_refresh THEN 'full_refresh'
            WHEN NOT EXISTS (SELECT 1 FROM parking_tickets_raw) THEN 'first_run'
            WHEN year(requested_on) IN (SELECT year FROM offered) THEN 'current'
            ELSE 'latest'
        END AS rule
    FROM load_requests
), chosen AS (
    SELECT request_id, unnest(string_split(year_list, ','))::INTEGER AS year, rule
    FROM ruled WHERE rule = 'explicit'
    UNION SELECT request_id, NULL, rule FROM ruled WHERE rule = 'invalid'
    UNION SELECT request_id, unnest((SELECT list(year) FROM offered)), rule
    FROM ruled WHERE rule IN ('full_refresh', 'first_run')
    UNION SELECT request_id, year(requested_on), rule FROM ruled WHERE rule = 'current'
    UNION SELECT request_id, (SELECT max(year) FROM offered), rule FROM ruled WHERE rule = 'latest'
)
SELECT request_id, year::INTEGER AS year, rule, coalesce(resources, 0) AS resources
FROM chosen LEFT JOIN offered USING (year)

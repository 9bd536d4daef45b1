-- The urls of a year that have no file, and the files that belong to no year.
-- uses: resource_catalog
SELECT
    url,
    'not_downloaded' AS problem,
    min(resource_name) AS resource_name,
    min(source_year) AS source_year,
    NULL::BIGINT AS file_id
FROM resource_catalog ANTI JOIN source_files USING (url)
WHERE url IS NOT NULL
GROUP BY url
HAVING count(source_year) > 0
UNION ALL
SELECT url, if(count(times_listed) > 0, 'no_year', 'unlisted'), min(resource_name), NULL, file_id
FROM source_files LEFT JOIN resource_catalog USING (url)
GROUP BY url, file_id
HAVING count(source_year) = 0

-- The years on offer and how much of each has been downloaded.
-- uses: resource_catalog
WITH years AS (
    SELECT source_year, count(*) AS resources, count(DISTINCT url) AS urls
    FROM resource_catalog
    WHERE source_year IS NOT NULL
    GROUP BY source_year
), fetched AS (
    SELECT source_year, count(*) AS files, sum(octet_length(content)) AS bytes
    FROM (SELECT DISTINCT source_year, url FROM resource_catalog) JOIN source_files USING (url)
    GROUP BY source_year
)
SELECT
    source_year,
    resources,
    urls,
    coalesce(files, 0) AS downloaded,
    coalesce(bytes, 0)::BIGINT AS total_bytes,
    coalesce(files, 0) = urls AS complete
FROM years LEFT JOIN fetched USING (source_year)
ORDER BY source_year

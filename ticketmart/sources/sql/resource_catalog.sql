-- The distinct resources that successful catalogue responses list.
WITH good AS (
    SELECT CASE WHEN json_valid(body) THEN body::JSON END AS document FROM catalog_responses
), entries AS (
    SELECT unnest(json_extract(document, '$.result.resources[*]')) AS entry
    FROM good
    WHERE json_extract(document, '$.success')::VARCHAR = 'true'
)
SELECT
    entry ->> 'name' AS resource_name,
    entry ->> 'url' AS url,
    entry ->> 'format' AS file_format,
    try_cast(
        regexp_extract(entry ->> 'name', '(^|[^\pL\pN_])(20[0-9]{2})($|[^\pL\pN_])', 2) AS INTEGER
    ) AS source_year,
    count(*) AS times_listed
FROM entries
WHERE json_type(entry) = 'OBJECT'
GROUP BY ALL

-- The catalogue responses that contribute nothing, and why.
WITH assessed AS (
    SELECT
        response_id,
        make_timestamp(epoch_us(fetched_at)) AS fetched_at,
        CASE
            WHEN body IS NULL THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_extract(body, '$.success')::VARCHAR IS DISTINCT FROM 'true' THEN 'unsuccessful'
        END AS problem
    FROM catalog_responses
)
SELECT * FROM assessed WHERE problem IS NOT NULL

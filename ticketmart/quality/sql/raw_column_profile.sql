-- Each raw column's values per year, and half the summed differences to their shares a year before.
WITH texts AS (
    SELECT year(date_of_infraction)::INTEGER AS year, COLUMNS(* EXCLUDE (date_of_infraction, loaded_at))::VARCHAR
    FROM parking_tickets_raw
), counts AS (
    SELECT year, column_name, value, count(*) AS n, n / sum(n) OVER (PARTITION BY year, column_name) AS share
    FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (year))))
    GROUP BY year, column_name, value
), differences AS (
    SELECT year, column_name, abs(sum(share)) AS difference
    FROM (FROM counts UNION ALL SELECT year + 1, column_name, value, n, -share FROM counts)
    WHERE year - 1 IN (SELECT year FROM counts)
    GROUP BY year, column_name, value
)
SELECT
    year,
    column_name,
    sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS nulls,
    coalesce(sum(n) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blanks,
    count(value) AS distinct_values,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    any_value(drift) AS drift
FROM counts
LEFT JOIN (SELECT year, column_name, sum(difference) / 2 AS drift FROM differences GROUP BY ALL) USING (year, column_name)
GROUP BY year, column_name

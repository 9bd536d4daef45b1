-- The timed tickets of known officers, with the number of their run.
-- uses: placed_tickets
WITH paused AS (
    SELECT *, moment > lag(moment) OVER in_time + INTERVAL 30 MINUTES AS starts_run
    FROM placed_tickets
    WHERE officer_tag_number IS NOT NULL AND moment IS NOT NULL
    WINDOW in_time AS (PARTITION BY officer_tag_number ORDER BY moment)
)
SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY officer_tag_number ORDER BY moment) AS run_no
FROM paused

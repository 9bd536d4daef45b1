-- Each officer's runs of tickets.
-- uses: tickets_in_runs
SELECT
    officer_tag_number,
    min(moment) AS started_at,
    max(moment) AS ended_at,
    count(*) AS tickets,
    count(DISTINCT street_address) AS addresses,
    sum(set_fine_amount)::DECIMAL(20, 2) AS total_fines_cad
FROM tickets_in_runs
GROUP BY officer_tag_number, run_no

-- The conformed lines of each chain's latest delivery per month label.
-- uses: located_lines
SELECT *
FROM located_lines
QUALIFY received_at = max(received_at) OVER (PARTITION BY account_name, report_month)

-- The months that have clean lines.
-- uses: clean_lines
SELECT DISTINCT month_date, month_date = max(month_date) OVER () AS is_latest
FROM clean_lines
WHERE month_date IS NOT NULL

-- uses: merged_lines
SELECT * EXCLUDE (month_date) FROM merged_lines

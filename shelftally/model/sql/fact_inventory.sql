-- uses: merged_lines
SELECT * EXCLUDE (report_month, account_name) FROM merged_lines

-- uses: current_lines
SELECT * EXCLUDE (received_at) FROM current_lines

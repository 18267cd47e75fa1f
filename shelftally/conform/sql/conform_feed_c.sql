-- uses: located_lines
SELECT * EXCLUDE (received_at) FROM located_lines WHERE account_name = 'CHAIN_C'

-- uses: feed_lines
SELECT * EXCLUDE (received_at) FROM feed_lines WHERE account_name = 'CHAIN_A'

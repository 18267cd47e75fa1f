-- The conformed lines of all deliveries.
-- uses: feed_lines, traced_stores
SELECT * FROM feed_lines WHERE account_name <> 'CHAIN_C'
UNION ALL
SELECT l.* REPLACE (s.pincode AS pincode, s.state AS state, s.city AS city)
FROM feed_lines AS l
JOIN traced_stores AS s
    ON s.store_code IS NOT DISTINCT FROM l.store_code
    AND s.store_name IS NOT DISTINCT FROM l.store_name
WHERE account_name = 'CHAIN_C'
